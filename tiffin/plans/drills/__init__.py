"""Recovery drills: interrupted, rerun or concurrent jobs must produce the same result as a normal run."""

"""Library tests. Sample archives are read from the directory set in TEST_DATA_DIR."""

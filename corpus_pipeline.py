"""Build training sequences from raw documents: filter, remove boilerplate, deduplicate and pack.

Each stage consumes the full output of the previous one. Stage outputs are written to Parquet and read back to
truncate lineage, so no stage runs twice and losing an executor only triggers recomputation in the current stage.

Stages can also run independently. Each processes texts without truncation and returns an empty result for empty
input. All but the last pass additional columns through unchanged, regardless of their names.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR [--resume]
"""

import argparse
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm import language, line_dedup, near_dedup, packing, quality
from tiffin.llm.queries import END_ID, SEQUENCE_TOKENS, WORD_TOKENIZER, read_documents
from tiffin.llm.tokens import resolve_tokenizer_path
from tiffin.session import build_session, make_scratch_path
from tiffin.storage.files import Folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or are outliers for their language and source.

    Null and blank texts are dropped. A null lang or source forms its own group, and doc_id is not used. Duplicate
    rows are kept or dropped together, and bounds are inclusive.
    """
    return quality.drop_low_quality(docs)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the documents' own labels and drop documents it cannot identify.

    Texts that are null, contain no letters or tie between two languages are dropped. Rows with a null lang are
    excluded from training but still classified. If there are no labels, every text containing a letter is kept.
    Duplicate rows are kept or dropped together.
    """
    return language.drop_unidentified(docs, language.train(docs))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and recompute n_chars.

    No rows are dropped. A null text stays null, with a null n_chars, and a text containing only boilerplate becomes
    empty. Rows with a null source are treated as one source. Duplicate rows count as separate documents, and lines
    exactly at the ratio threshold are kept.
    """
    return line_dedup.strip_boilerplate(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest doc_id in each cluster of exact and near duplicates.

    A null doc_id sorts last, and only one row is kept among tied or identical rows. Null and blank texts are never
    treated as duplicates and are all kept.
    """
    return near_dedup.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and its position in a training sequence.

    A null or empty text yields only the end token, and texts longer than a sequence are split. Every row is packed,
    including duplicates and rows with a null doc_id. Equal-length chunks are ordered by a seeded tiebreaker. Other
    columns are ignored.
    """
    return packing.explode_pieces(
        packing.pack_documents(
            docs, resolve_tokenizer_path(WORD_TOKENIZER), SEQUENCE_TOKENS, END_ID
        )
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("minhash_near_dedup", keep_one_near_copy),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the `documents` table and return the final stage's output.

    Each stage writes a table named after it under `output_dir`, which defaults to a shared scratch directory.
    Tables are written to a staging path and get their final name only once complete.

    With `resume`, an interrupted run skips its completed stages; the input documents must be unchanged. Any other
    existing stage output raises FileExistsError and is never overwritten.
    """
    output_folder = Folder(spark, output_dir or make_scratch_path(spark, "corpus"))
    stage_names = [name for name, _ in STAGES]
    completed_stages = list(takewhile(output_folder.has, stage_names)) if resume else []
    if conflicting_tables := [
        name for name in stage_names[len(completed_stages) :] if output_folder.has(name)
    ]:
        raise FileExistsError(
            f"{output_folder.path} already holds {', '.join(conflicting_tables)}"
        )

    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        if name not in completed_stages:
            staging_name = output_folder.draft_name()
            stage(spark, docs, sf_dir).write.parquet(
                f"{output_folder.path}/{staging_name}"
            )
            if not output_folder.claim(staging_name, name):
                raise FileExistsError(
                    f"Another run has written {name} to {output_folder.path}"
                )
        docs = spark.read.parquet(f"{output_folder.path}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the result of each stage")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="go on after the stages that the folder holds",
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir, arguments.resume)

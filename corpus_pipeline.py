"""Pipeline that turns raw documents into a clean, deduplicated and tokenized training corpus.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory with the ``documents``, ``labels`` and
``benchmark`` tables. All stages but the last preserve their input columns, whatever their names. Null or empty
text passes every stage and produces no pieces. Duplicate rows are kept or dropped together, and empty input
produces empty output.
"""

import argparse
import json
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainline.functions.vectors import quoted
from grainline.llm.decontamination import find_overlaps
from grainline.llm.jaccard_join import drop_near_duplicates
from grainline.llm.line_dedup import NON_WHITESPACE_PATTERN, dedup_lines
from grainline.llm.queries import load_default_piece_model
from grainline.llm.sentence_pieces import encode_pieces
from grainline.llm.toxicity import fit_toxicity, score_toxicity
from grainline.operators.partitioning import checkpointed
from grainline.plans.stages import StageRunner, compute_content_digest
from grainline.sources.tables import read_table
from grainline.sources.versioned import open_table, overwrite_table


def _pack_metadata_columns(docs: DataFrame) -> DataFrame:
    """Pack all columns except ``text`` into a struct so an operator's output columns can't overwrite them."""
    metadata = F.struct(*(quoted(name) for name in docs.columns if name != "text"))
    return docs.select("doc_id", "text", metadata.alias("others"))


def _unpack_metadata_columns(rows: DataFrame, docs: DataFrame) -> DataFrame:
    return rows.select("text", "others.*").select(*map(quoted, docs.columns))


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the documents and their labels, and drop those predicted to be toxic."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return _unpack_metadata_columns(
        score_toxicity(_pack_metadata_columns(docs), model).filter(
            F.col("predicted") == 0
        ),
        docs,
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence. Drop documents that become blank and update ``n_chars``."""
    is_unchanged = F.size("removed_lines") == 0
    deduped_df = dedup_lines(_pack_metadata_columns(docs)).filter(
        is_unchanged | F.col("text").rlike(NON_WHITESPACE_PATTERN)
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(is_unchanged, F.col("others.n_chars")).otherwise(length)
        deduped_df = deduped_df.withColumn(
            "others", F.col("others").withField("n_chars", n_chars)
        )
    return _unpack_metadata_columns(deduped_df, docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop whole documents that overlap a benchmark item, since the surrounding text may leak the answer."""
    overlaps_df = find_overlaps(
        _pack_metadata_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_metadata_columns(overlaps_df.filter(F.col("n_hit") == 0), docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``piece_ids``, ``n_pieces`` and ``round_trip`` (whether the ids decode to the text)."""
    return encode_pieces(docs, load_default_piece_model(spark)).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpointed(stage(spark, docs, sf_dir), name)
    return docs


def run_restartable(spark: SparkSession, sf_dir: str, root: str) -> dict[str, int]:
    """Like ``run``, but persist each stage's output as the table ``root/<stage>``. Return row counts by stage.

    After an interruption, the next run skips completed stages unless one of the three input tables has changed.
    Code and tokenizer changes are not detected and require a new ``root``.
    """

    def write_stage(stage: Callable, docs: DataFrame, path: str) -> int:
        return overwrite_table(stage(spark, docs, sf_dir), path).count()

    tables = [
        read_table(spark, sf_dir, name) for name in ("documents", "labels", "benchmark")
    ]
    input_fingerprints = [
        (table.columns, compute_content_digest(table)) for table in tables
    ]
    docs, runner, row_counts = tables[0], StageRunner(spark, root), {}
    for name, stage in STAGES:
        row_counts[name] = runner.run(
            name,
            input_fingerprints,
            partial(write_stage, stage, docs, f"{root}/{name}"),
        )
        docs = open_table(spark, f"{root}/{name}")
    return row_counts


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and encode a corpus; resumes after a stop."
    )
    parser.add_argument(
        "--tables",
        required=True,
        help="the folder with documents, labels and benchmark",
    )
    parser.add_argument(
        "--root", required=True, help="the folder that gets a table for each stage"
    )
    args = parser.parse_args()
    spark = SparkSession.builder.appName("grainline corpus").getOrCreate()
    print(json.dumps(run_restartable(spark, args.tables, args.root), indent=2))


if __name__ == "__main__":
    main()

"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its result is
checkpointed to shared storage as Parquet, so losing an executor never recomputes an earlier stage.

All stages process texts without truncation and return no rows for empty input. All but the last preserve
their input columns, including any extra columns, regardless of their names.

``spark-submit corpus_pipeline.py documents/ out/`` saves stage outputs in ``out/`` and resumes an interrupted run.
"""

import argparse
import json
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsift.errors import InputError
from cartsift.functions.frames import spread
from cartsift.llm.frames import materialize, write_and_reload
from cartsift.llm.language import filter_by_language_score
from cartsift.llm.near_duplicates import drop_near_duplicates
from cartsift.llm.queries import (
    read_table,
    standard_language_model,
    standard_mix,
    standard_packing,
)
from cartsift.llm.repeats import remove_repeats
from cartsift.operators.profiling import require_columns
from cartsift.plans.results import JobResult, finish_job
from cartsift.session import build_session
from cartsift.sources.files import CommitLog, ManagedFolder, require_disjoint_paths
from cartsift.sources.parquet import read_parquet


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or have no language with a probability above 0.5.

    Rows with a null ``lang`` provide no training label but are still scored. Duplicates are kept or dropped together.
    """
    docs = spread(docs)
    return filter_by_language_score(docs, standard_language_model(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest ``doc_id``, per near-duplicate group (80% five-word shingle similarity).

    Rows with no words or a null ID are never grouped and are always retained.
    """
    return drop_near_duplicates(spread(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages of 50+ words, drop rows with no words left, and recompute ``n_chars``."""
    return remove_repeats(spread(docs)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source meets its target. Upsampled copies share a ``doc_id``.

    Rows with a null source are treated as a single source. Texts with no words are never sampled.
    """
    return standard_mix(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split all rows, including duplicates, into segments of 2,048-token sequences. Null text is treated as empty.

    Upsampled copies from the mixing stage are placed after all first occurrences rather than next to them.
    """
    return standard_packing(spread(docs))


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", drop_near_copies),
    ("suffix_dedup", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply :data:`STAGES` to the ``documents`` table in ``sf_dir`` and return the packed segments."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def run_resumable(spark: SparkSession, source: str, target: str) -> JobResult:
    """Apply :data:`STAGES` to the Parquet table ``source``, resuming after the last stage committed in ``target``.

    Each stage writes a new directory under ``target`` and is complete only once committed, so partial output
    is never read. Nothing is deleted. The report lists each stage's directory and row count. A ``target``
    is tied to a single ``source``, whose contents must not change between runs.
    """
    require_disjoint_paths(spark, source, target)
    docs = require_columns(
        read_parquet(spark, source), ["doc_id", "text", "lang", "source"]
    )
    commit_log = CommitLog(spark, f"{target}/_commits")
    if commit_log.latest.get("source", source) != source:
        raise InputError(f"{target} holds a run over {commit_log.latest['source']}")
    completed_stages = commit_log.latest.get("stages", {})
    skipped_stages = list(completed_stages)
    for name, stage in STAGES:
        if name not in completed_stages:
            stage_dir = ManagedFolder(spark, target, name)
            row_count = write_and_reload(
                stage(spark, docs, source), stage_dir.path
            ).count()
            completed_stages = completed_stages | {
                name: {"folder": stage_dir.name, "rows": row_count}
            }
            commit_log.add({"source": source, "stages": completed_stages})
        docs = read_parquet(spark, f"{target}/{completed_stages[name]['folder']}")
    return finish_job(
        "corpus_pipeline", docs, stages=completed_stages, skipped_stages=skipped_stages
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Call :func:`run_resumable`, print its report, and return the exit status."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack documents for training."
    )
    parser.add_argument(
        "source", help="Parquet table with doc_id, text, lang and source"
    )
    parser.add_argument("target", help="folder for the results of the stages")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    args = parser.parse_args(argv)
    try:
        result = run_resumable(build_session(args.master), args.source, args.target)
    except InputError as error:
        print(f"corpus_pipeline: {error}", file=sys.stderr)
        return 1
    print(json.dumps(result.report, indent=2))
    return 0


if __name__ == "__main__":
    sys.exit(main())

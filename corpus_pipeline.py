"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Documents have the nullable columns `doc_id`, `text`, `lang`, `source` and `n_chars`. Extra columns
are passed through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwright.llm.decontamination import drop_contaminated
from lendwright.llm.jaccard import SimilarityConfig, drop_near_duplicates
from lendwright.llm.language import filter_by_language, train_identifier
from lendwright.llm.line_dedup import remove_repeated_lines
from lendwright.llm.mixing import mix_sources
from lendwright.llm.queries import TRAINING_MIXTURE, read_corpus_table
from lendwright.llm.tokens import WORD_PATTERN
from lendwright.session import make_scratch_path


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently identified as one of the languages in the `lang` column.

    Null texts and texts with no letters are always dropped. If no row has a language label, the
    result is empty. Filtering depends only on the text, so duplicate rows get the same result and
    a row with a null or incorrect `lang` can still be kept.
    """
    return filter_by_language(docs, train_identifier(docs))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate repeated line sequences, keeping the first, and drop documents with no words.

    Null and empty texts are also dropped, and `n_chars` is recomputed. Duplicate rows are reduced
    to one if their text is long enough.
    """
    cleaned = remove_repeated_lines(docs, report=False)
    return cleaned.filter(F.col("text").rlike(WORD_PATTERN)).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, choosing the lowest id (nulls last).

    Duplicate rows are reduced to one. Null texts and texts with no words are never clustered and
    are all kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item, in any order.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target size.

    The `copy` column indexes each row's copies. Null and empty texts have size 0 and are sampled
    like the rest of their source. Duplicate rows are sampled the same number of times.
    """
    return mix_sources(docs, TRAINING_MIXTURE)


STAGES = [
    ("language_id", keep_identified),
    ("line_dedup", dedup_lines),
    ("ngram_jaccard_join", dedup_documents),
    ("benchmark_decontamination", decontaminate),
    ("mix_sources", mix),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each output to a new `<out_dir>/<stage>` directory.

    `out_dir` defaults to a new directory under `spark.checkpoint.dir`.
    """
    out_dir = out_dir or make_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out_dir}/{name}")
        docs = spark.read.parquet(f"{out_dir}/{name}")
    return docs

"""Read corpus tables from a data directory, where each is stored as `<name>.parquet`.

documents   doc_id, text, lang, source, n_chars
pages       page_id, url, html
benchmark   item_id, text: test items that must be excluded from training
labels      doc_id, quality, toxic: 0 or 1, for a subset of the documents
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laudaria.llm.support.rows import broadcast_if_small
from laudaria.plans.workspace import locate

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

_SMALL_FILE_BYTES = 128 << 20
_MIN_BYTES_PER_TASK = 1 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory without enforcing a schema.

    A single small file would be processed by one task, so it is repartitioned across the available cores.
    """
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    fs, hadoop_path = locate(spark, path)
    status = fs.getFileStatus(hadoop_path)
    num_partitions = min(
        status.getLen() // _MIN_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return (
        df.repartition(num_partitions)
        if status.isFile()
        and num_partitions > 1
        and status.getLen() <= _SMALL_FILE_BYTES
        else df
    )


def filter_trusted_documents(docs_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return the documents labelled high quality and non-toxic. Label rows containing a null are ignored."""
    trusted_ids_df = labels_df.filter(
        (F.col("quality") == 1) & (F.col("toxic") == 0)
    ).select("doc_id")
    return docs_df.join(broadcast_if_small(trusted_ids_df), "doc_id", "semi")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)

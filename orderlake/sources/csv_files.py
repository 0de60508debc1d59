"""Read and write CSV files that round-trip losslessly and are compatible with other tools.

Quotes are doubled as in RFC 4180. Null is written as an empty field and an empty string as a pair of quotes.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write CSV files to a new directory, partitioned by the `partition_by` columns."""
    df.write.options(**_CSV_OPTIONS).partitionBy(*partition_by).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    # The reader replaces empty fields with `nullValue`, then converts every `nullValue` to null. Use a unique
    # sentinel, because the default (an empty string) would also turn quoted empty strings into null.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
    )
    return reader.schema(schema).csv(path).select(*schema.names)

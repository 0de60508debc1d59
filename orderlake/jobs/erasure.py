"""Store customer names and contact details encrypted, and erase them by crypto-shredding.

PII fields are encrypted on ingestion into bronze and downstream layers copy the ciphertext, so no file ever holds them
in plaintext. An erasure rewrites one narrow row per customer, regardless of order count, and preserves all metrics.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from orderlake.changes.feeds import is_delete, get_latest_changes
from orderlake.operators.frames import with_labels, small_frame, union_all
from orderlake.operators.joins import skew_join
from orderlake.plans import gold, silver
from orderlake.plans.bronze import CORE_ROLES
from orderlake.plans.model import Model
from orderlake.plans.outreach import MART_TABLE, build_mart_from_metrics
from orderlake.session import map_concurrently, run_concurrently
from orderlake.sources.catalog import SourceLike, as_source
from orderlake.sources.scratch import stage, materialize_for_size_estimate
from orderlake.sources.sealing import KeyRing, generate_master_key
from orderlake.sources.warehouse import Transaction, Snapshot, Warehouse

KEY_RING = KeyRing("sealed_customer_secrets", "customer_key")

_CONTACT_FIELDS = {name: name for name in ("name", "address", "phone", "comment")}
# For each dataset, maps the customer's PII fields to their column names.
PERSONAL_FIELDS = {
    "bronze_customer": _CONTACT_FIELDS,
    "bronze_customer_feed": _CONTACT_FIELDS,
    "dim_customer": _CONTACT_FIELDS,
    "wide_orders": _CONTACT_FIELDS | {"comment": "comment_right"},
    MART_TABLE: {"name": "customer_name"},
}


def sealed_table(dataset: str) -> str:
    if dataset not in PERSONAL_FIELDS:
        raise ValueError(
            f"unknown dataset {dataset}; choose from {', '.join(PERSONAL_FIELDS)}"
        )
    return f"sealed_{dataset}"


def store_encrypted(warehouse: Warehouse, source: SourceLike, master: bytes) -> None:
    """Write or reload the five encrypted datasets in one commit. Previously erased customers remain erased."""
    spark = warehouse.spark
    model = Model(spark, source, *CORE_ROLES, "customer_feed")
    roles = ["customer", "customer_feed"]
    with warehouse.change() as txn:

        def write_dataset(dataset: str, df: DataFrame) -> DataFrame:
            return txn.replace(sealed_table(dataset), df)

        def write_bronze(role: str) -> DataFrame:
            return write_dataset(
                f"bronze_{role}",
                KEY_RING.seal(txn, master, model.bronze(role), _CONTACT_FIELDS),
            )

        KEY_RING.issue(
            txn,
            master,
            union_all(model.bronze(role).select(KEY_RING.key) for role in roles),
        )
        customers_df, _ = map_concurrently(spark, write_bronze, roles)
        dim_customer_df = write_dataset(
            "dim_customer",
            silver.dim_customer(
                customers_df, model.bronze("nation"), model.bronze("region")
            ),
        )
        run_concurrently(
            spark,
            lambda: write_dataset(
                "wide_orders", gold.wide_orders(model.fct_orders, dim_customer_df)
            ),
            lambda: write_dataset(
                MART_TABLE,
                build_mart_from_metrics(model.customer_metrics, dim_customer_df),
            ),
        )


def read_decrypted(snapshot: Snapshot, dataset: str, master: bytes) -> DataFrame:
    """Read and decrypt a stored dataset. PII fields are null for erased customers."""
    return KEY_RING.unseal(
        snapshot,
        master,
        snapshot.read(sealed_table(dataset)),
        PERSONAL_FIELDS[dataset].values(),
    )


def _count_encrypted_values(snapshot: Snapshot) -> DataFrame:
    """Return each customer's distinct combinations of encrypted fields, with one row count column per dataset.

    Downstream layers copy the bronze ciphertext, so deduplicating avoids decrypting it for every row that repeats it.
    """

    def select_pii(dataset: str) -> DataFrame:
        available_columns = {
            field: col(name) for field, name in PERSONAL_FIELDS[dataset].items()
        }
        pii_columns = [
            available_columns.get(field, lit(None).cast("binary")).alias(field)
            for field in _CONTACT_FIELDS
        ]
        return with_labels(
            snapshot.read(sealed_table(dataset)).select(KEY_RING.key, *pii_columns),
            dataset=dataset,
        )

    pii_df = union_all(map_concurrently(snapshot.spark, select_pii, PERSONAL_FIELDS))
    count_exprs = [
        count_if(col("dataset") == dataset).alias(dataset)
        for dataset in PERSONAL_FIELDS
    ]
    return materialize_for_size_estimate(
        pii_df.groupBy(KEY_RING.key, *_CONTACT_FIELDS).agg(*count_exprs)
    )


def _count_decryptable_values(
    txn: Transaction, master: bytes, new_master: bytes, customers: DataFrame
) -> DataFrame:
    """Count decryptable values per dataset and field, for `customers` before an erasure and for all customers after it.

    An erasure changes only the key ring, so the datasets are read once and decrypted with both the old and new rings.
    """
    targets_df = customers.withColumn("is_matched", lit(True))
    flagged_df = skew_join(
        _count_encrypted_values(txn), targets_df, KEY_RING.key, nulls_match=True
    )
    before_df = KEY_RING.unseal(txn.base, master, flagged_df, _CONTACT_FIELDS)
    after_df = KEY_RING.unseal(txn, new_master, flagged_df, _CONTACT_FIELDS)
    decrypted_df = union_all(
        [with_labels(before_df, ring="old"), with_labels(after_df, ring="new")]
    )
    is_before = col("ring") == "old"

    def build_field_stats(dataset: str, field: str) -> Column:
        def count_rows_where(condition: Column) -> Column:
            return coalesce(F.sum(when(condition, col(dataset))), lit(0))

        return struct(
            lit(dataset).alias("dataset"),
            lit(field).alias("field"),
            count_rows_where(is_before).alias("row_count"),
            count_rows_where(is_before & col("is_matched")).alias("matched_rows"),
            count_rows_where(is_before & col("is_matched") & isnotnull(field)).alias(
                "erased_values"
            ),
            count_rows_where(~is_before & isnotnull(field)).alias("remaining_values"),
        )

    field_stats = [
        build_field_stats(dataset, field)
        for dataset, fields in PERSONAL_FIELDS.items()
        for field in fields
    ]
    return decrypted_df.agg(array(*field_stats).alias("figures")).select(
        inline("figures")
    )


def crypto_shred_customers(
    warehouse: Warehouse, customers: DataFrame, master: bytes, new_master: bytes
) -> DataFrame:
    """Erase PII for the given `customer_key` values from the stored datasets and return a per-field report.

    The master key is rotated to `new_master`. The caller must then destroy `master`, the only way to recover the erased
    data. The erasure is a single commit, so an interrupted call can be retried without losing any other data.
    """
    customers = stage(customers.select(KEY_RING.key).distinct())
    with warehouse.change() as txn:
        KEY_RING.erase(txn, master, new_master, customers)
    previous_master = (
        new_master if KEY_RING.opens_with(txn.base, new_master) else master
    )
    # Materialize the report so its plan no longer references the old key.
    return stage(_count_decryptable_values(txn, previous_master, new_master, customers))


def get_deleted_customer_keys(customer_feed: DataFrame) -> DataFrame:
    """Return the keys of customers whose latest change is a delete."""
    changes_df = customer_feed.select(
        KEY_RING.key, "changed_at", "feed_id", "change_type"
    )
    return (
        get_latest_changes(changes_df, KEY_RING.key)
        .filter(is_delete())
        .select(KEY_RING.key)
    )


def store_sealed_layers(
    spark: SparkSession, source: SourceLike, warehouse_root: str, key_file: str
) -> DataFrame:
    """Store the five datasets that contain PII, encrypted under the master key in a local file. Returns the mart."""
    warehouse = Warehouse(spark, warehouse_root)
    master = Path(key_file).read_bytes()
    store_encrypted(warehouse, source, master)
    return read_decrypted(warehouse.snapshot(), MART_TABLE, master)


def sealed_dataset(
    spark: SparkSession, source: SourceLike, name: str, key_file: str
) -> DataFrame:
    """Read and decrypt a dataset from the `source` warehouse."""
    return read_decrypted(
        Warehouse(spark, as_source(source).location).snapshot(),
        name,
        Path(key_file).read_bytes(),
    )


def erase_customers(
    spark: SparkSession,
    source: SourceLike,
    warehouse_root: str | None = None,
    key_file: str | None = None,
    new_key_file: str | None = None,
    customers: str | None = None,
) -> DataFrame:
    """Erase PII for closed accounts, or for the comma-separated keys in `customers`, and return a report.

    The encrypted datasets are written first if the warehouse lacks them. After this returns, destroy `key_file` and use
    `new_key_file` instead. Without `warehouse_root`, omitted key files are replaced by ephemeral master keys.
    """
    if warehouse_root and not (key_file and new_key_file):
        raise ValueError("a lasting warehouse needs a key_file and a new_key_file")
    master, new_master = (
        Path(file).read_bytes() if file else generate_master_key()
        for file in (key_file, new_key_file)
    )
    warehouse = Warehouse(spark, warehouse_root)
    if KEY_RING.name not in warehouse.snapshot():
        store_encrypted(warehouse, source, master)
    if customers is None:
        customer_keys_df = get_deleted_customer_keys(
            Model(spark, source).bronze("customer_feed")
        )
    else:
        customer_keys_df = small_frame(
            spark, f"{KEY_RING.key} long", [(int(key),) for key in customers.split(",")]
        )
    return crypto_shred_customers(warehouse, customer_keys_df, master, new_master)

"""Jobs that flatten nested documents into tables and denormalize tables into nested documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from docferry.jobs.shared import get_source_and_target
from docferry.operators.nesting import embed_children, embed_in_buckets, flatten
from docferry.operators.views import Derive
from docferry.plans.job import run_job
from docferry.plans.settings import extract_stage, load_stage
from docferry.sources.database import Database

RECORDS_PER_BUCKET = 100

FLAT_CONTACTS_SQL = """
    SELECT customer_id, coalesce(contact_no, 0)::INT AS contact_no, full_name,
           address.street, address.city, address.postcode, address.country,
           contact.kind, contact.handle, contact.verified
    FROM customer_docs LEFT JOIN (
        SELECT customer_id, unnest(contacts) AS contact, generate_subscripts(contacts, 1) AS contact_no
        FROM customer_docs
    ) USING (customer_id)
"""


def flatten_contacts(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the customers as a flat table for relational tools, with one row per contact."""

    def explode_contacts(customers_df: DataFrame) -> DataFrame:
        flat_df = flatten(
            customers_df.select("customer_id", "full_name", "address", "contacts"),
            "contacts",
            "contact_no",
        )
        return flat_df.selectExpr(
            "customer_id", "contact_no", "* EXCEPT (customer_id, contact_no)"
        )

    source, target = get_source_and_target(spark, data_dir, target_dir)
    return _reshape_and_load(
        source, ["customer_docs"], explode_contacts, target.options("customer_contacts")
    )


ORDERS_WITH_LINES_SQL = """
    SELECT o_orderkey, o_custkey, o_orderstatus, o_orderdate, coalesce(order_lines, []) AS order_lines
    FROM orders LEFT JOIN (
        SELECT l_orderkey, list(
                   struct_pack(l_linenumber, l_partkey, l_quantity, l_extendedprice)
                   ORDER BY l_linenumber NULLS FIRST, l_partkey NULLS FIRST,
                            l_quantity NULLS FIRST, l_extendedprice NULLS FIRST
               ) AS order_lines
        FROM lineitem
        GROUP BY l_orderkey
    ) ON l_orderkey = o_orderkey
"""


def embed_order_lines(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load orders into a document collection, embedding their line items as a sorted array."""

    def embed_line_items(orders_df: DataFrame, line_items_df: DataFrame) -> DataFrame:
        headers_df = orders_df.select(
            "o_orderkey", "o_custkey", "o_orderstatus", "o_orderdate"
        )
        fields = ["l_linenumber", "l_partkey", "l_quantity", "l_extendedprice"]
        return embed_children(
            headers_df,
            "o_orderkey",
            line_items_df,
            "l_orderkey",
            fields,
            into="order_lines",
        )

    source, target = get_source_and_target(spark, data_dir, target_dir)
    return _reshape_and_load(
        source,
        ["orders", "lineitem"],
        embed_line_items,
        target.options("order_documents"),
    )


RECORD_BUCKETS_SQL = f"""
    SELECT customer_id, bucket_no, count(*)::INT AS records, min(record_id) AS first_record_id,
           max(record_id) AS last_record_id, coalesce(sum(integer_datum), 0)::BIGINT AS integer_total
    FROM (
        SELECT *, (row_number() OVER (PARTITION BY customer_id ORDER BY record_id) - 1)
                  // {RECORDS_PER_BUCKET} AS bucket_no
        FROM (SELECT DISTINCT record_id, customer_id, integer_datum FROM typed_rows)
    )
    GROUP BY ALL
"""


def bucket_records(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load each customer's records into size-limited bucket documents and return a summary of each bucket."""

    def bucket_by_customer(records_df: DataFrame) -> DataFrame:
        return embed_in_buckets(
            records_df, "customer_id", "record_id", RECORDS_PER_BUCKET, into="embedded"
        )

    source, target = get_source_and_target(spark, data_dir, target_dir)
    return _reshape_and_load(
        source, ["typed_rows"], bucket_by_customer, target.options("record_buckets")
    ).selectExpr(
        "customer_id",
        "bucket_no",
        "array_size(embedded.record_id) AS records",
        "element_at(embedded.record_id, 1) AS first_record_id",
        "element_at(embedded.record_id, -1) AS last_record_id",
        "aggregate(embedded.integer_datum, 0L, (total, value) -> total + coalesce(value, 0)) AS integer_total",
    )


def _reshape_and_load(
    source: Database,
    tables: list[str],
    transform: Callable[..., DataFrame],
    target: dict[str, str],
) -> DataFrame:
    """Extract ``tables``, apply ``transform``, load the result into the target collection and read it back."""
    views = tuple(f"source_{table}" for table in tables)
    stages = [
        *(
            extract_stage(source.options(table), view)
            for table, view in zip(tables, views)
        ),
        Derive("reshaped", transform, views),
        load_stage("reshaped", target),
        extract_stage(target, "stored_reshaped"),
    ]
    return run_job(source.spark, stages).frame

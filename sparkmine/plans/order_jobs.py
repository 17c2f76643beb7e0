"""Order enrichment jobs over a folder of tables.

Tables: ``order_lines`` (``line_id, source_file, line, received_at``; a retried
upload repeats rows whole) and ``product_lines`` (``ordinal, line``), plus the
shared ``lineitem`` and ``part`` tables. The ``*_SQL`` constants state the same
results in SQL for an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.functions.ranking import values_at_ranks
from sparkmine.operators import joins
from sparkmine.plans.stored_orders import refresh_orders, store_orders
from sparkmine.sources import snapshots
from sparkmine.sources.files import load_table
from sparkmine.sources.orders import read_facts, read_lookup
from sparkmine.session import work_folder


def facts(spark: SparkSession, tables_dir: str):
    return read_facts(load_table(spark, tables_dir, "order_lines"))


def lookup(spark: SparkSession, tables_dir: str):
    return read_lookup(load_table(spark, tables_dir, "product_lines"))


def read_facts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facts(spark, tables_dir).rows


def read_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookup(spark, tables_dir).rows


def last_per_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return joins.current_payloads(lookup(spark, tables_dir).rows)


def enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid facts joined to the current payload of their product id."""
    current = joins.current_payloads(lookup(spark, tables_dir).rows)
    return joins.lookup_join(facts(spark, tables_dir).rows, current, lookup_cols=["payload"])


def lookup_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enriched(spark, tables_dir).select("line_id", "f0", "f1", "product_id", "payload", "f3")


def enrich_order_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = enriched(spark, tables_dir)
    return j.select(
        "line_id", "f0", "f1", "product_id", "payload", "f3",
        joins.enriched_line(F.col("f0"), F.col("f1"), F.col("product_id"), F.col("payload"),
                            F.col("f3")).alias("out_line"),
    )


def unmatched_order_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    keys = lookup(spark, tables_dir).rows.select("product_id")
    return joins.unmatched_facts(facts(spark, tables_dir).rows, keys).select(
        "line_id", "f0", "product_id", "source_file")


def lookup_key_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return joins.key_conflicts(lookup(spark, tables_dir).rows)


def daily_product_quantities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return joins.daily_quantities(enriched(spark, tables_dir))


def upsert_catalog(spark: SparkSession, store: str, lookup_rows: DataFrame) -> DataFrame:
    """Merge parsed lookup rows into the stored product table at ``store``.

    A stored row is replaced only by a line with a larger ordinal, so any split
    of the lines into batches, in any order, and any rerun give the same table.
    Each merge writes the next version of the table.
    """
    version, current = snapshots.latest(spark, store)
    batch = lookup_rows.select("product_id", "payload", "ordinal")
    merged = batch if current is None else current.unionByName(batch)
    table = joins.last_per_key(merged, "product_id", "ordinal", ["payload"])
    return snapshots.commit(table.select("product_id", "payload", "ordinal"), store, version + 1)


def refresh_enriched_orders_job(spark: SparkSession, tables_dir: str, cutoff: int | None = None, store: str | None = None) -> DataFrame:
    """Enrich all orders with the product lines before ``cutoff`` (an ordinal; by default the middle one),
    then pass the later lines on to the stored result and report what changed.

    A ``store`` that already holds orders is only refreshed.
    """
    lines = load_table(spark, tables_dir, "product_lines")
    n = lines.count()
    if cutoff is None and n:
        cutoff = int(values_at_ranks(lines, "ordinal", [n // 2], total=n)[0])
    products = lookup(spark, tables_dir).rows
    store = store or work_folder(spark, "enriched-orders")
    if not snapshots.complete_versions(spark, store):
        store_orders(store, facts(spark, tables_dir).rows, products.where(F.col("ordinal") < F.lit(cutoff)))
    return refresh_orders(store, products.where(F.col("ordinal") >= F.lit(cutoff)))


def run_enrich_order_lines(spark: SparkSession, lookup_path: str, facts_path: str, output: str,
                           quarantine: str | None = None) -> DataFrame:
    """Enrich fact text files with lookup text files and write ``out_line`` text.

    Line positions stand in for line ids and ordinals. Rejected lines go to
    ``quarantine`` (default ``<output>.rejected``) with their reason. Fails when
    ``output`` exists.
    """
    from sparkmine.sources.orders import read_fact_files, read_lookup_files
    from sparkmine.sources.writers import export_text

    parsed_facts = read_fact_files(spark, facts_path)
    parsed_lookup = read_lookup_files(spark, lookup_path)
    current = joins.current_payloads(parsed_lookup.rows)
    joined = joins.lookup_join(parsed_facts.rows, current, lookup_cols=["payload"])
    out = joined.select(
        "line_id", "f0", "f1", "product_id", "payload", "f3",
        joins.enriched_line(F.col("f0"), F.col("f1"), F.col("product_id"), F.col("payload"),
                            F.col("f3")).alias("out_line"))
    if snapshots.path_exists(spark, output):
        raise FileExistsError(f"output folder exists: {output}")
    export_text(out, "out_line", output, sort_by=[F.col("line_id")])
    rejected = (parsed_facts.rejected.select(F.lit("facts").alias("source"), F.col("line_id").alias("line_no"),
                                             "reason", "line")
                .unionByName(parsed_lookup.rejected.select(F.lit("lookup").alias("source"),
                                                           F.col("ordinal").alias("line_no"), "reason", "line")))
    rejected.write.mode("errorifexists").parquet(quarantine or output.rstrip("/") + ".rejected")
    return out


def current_product_catalog_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Upsert all lookup lines into a product table (a new one unless ``store`` is given)."""
    store = store or work_folder(spark, "catalog")
    return upsert_catalog(spark, store, lookup(spark, tables_dir).rows)


def latest_part_per_name_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    part = load_table(spark, tables_dir, "part")
    return joins.last_per_key(part, "p_name", "p_partkey", ["p_brand", "p_type", "p_retailprice"])


def lineitem_part_join_job(spark: SparkSession, tables_dir: str, max_size: int = 25) -> DataFrame:
    """Line items joined to the parts with ``p_size <= max_size``; others are dropped."""
    part = (load_table(spark, tables_dir, "part").where(F.col("p_size") <= max_size)
            .select(F.col("p_partkey").alias("l_partkey"), "p_name", "p_brand", "p_type"))
    items = load_table(spark, tables_dir, "lineitem").select(
        "l_orderkey", "l_linenumber", "l_partkey", "l_quantity")
    out = joins.lookup_join(items, part, on="l_partkey",
                            variable_cols=["p_name", "p_brand", "p_type"])
    return out.select("l_orderkey", "l_linenumber", "l_partkey", "l_quantity", "p_name", "p_brand", "p_type")


_FACTS_SQL = r"""
fl AS (SELECT DISTINCT line_id, line, source_file, received_at FROM order_lines),
fp AS (SELECT *, string_split(rtrim(regexp_replace(line, '\r$', ''), ' '), ' ') AS f FROM fl),
facts AS (SELECT line_id, f[1] AS f0, f[2] AS f1, f[3] AS product_id, f[4] AS f3, source_file, received_at
          FROM fp WHERE line IS NOT NULL AND len(f) >= 4),
ll AS (SELECT ordinal, regexp_replace(line, '\r$', '') AS s FROM product_lines),
lookup AS (SELECT ordinal, substr(s, 1, strpos(s, ' ') - 1) AS product_id,
                  substr(s, strpos(s, ' ') + 1) AS payload FROM ll WHERE strpos(s, ' ') > 0),
cur AS (SELECT product_id, ordinal, payload FROM lookup
        QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ordinal DESC) = 1),
joined AS (SELECT f.line_id, f.f0, f.f1, f.product_id, c.payload, f.f3 FROM facts f JOIN cur c USING (product_id))"""

READ_FACTS_SQL = f"WITH {_FACTS_SQL} SELECT * FROM facts"
READ_LOOKUP_SQL = f"WITH {_FACTS_SQL} SELECT ordinal, product_id, payload FROM lookup"
LAST_PER_KEY_SQL = f"WITH {_FACTS_SQL} SELECT product_id, ordinal, payload FROM cur"
LOOKUP_JOIN_SQL = f"WITH {_FACTS_SQL} SELECT * FROM joined"
ENRICH_ORDER_LINES_SQL = f"""WITH {_FACTS_SQL}
SELECT line_id, f0, f1, product_id, payload, f3,
       f0 || ' ' || f1 || ' ' || product_id || ' ' || payload || ' ' || f3 AS out_line FROM joined"""
UNMATCHED_ORDER_LINES_SQL = f"""WITH {_FACTS_SQL}
SELECT line_id, f0, product_id, source_file FROM facts
WHERE product_id NOT IN (SELECT product_id FROM lookup)"""
LOOKUP_KEY_CONFLICTS_SQL = f"""WITH {_FACTS_SQL}
SELECT product_id, count(*)::BIGINT AS n_lines, count(DISTINCT payload)::BIGINT AS n_payloads,
       max(ordinal) AS winning_ordinal, arg_max_null(payload, ordinal) AS winning_payload
FROM lookup GROUP BY product_id HAVING count(*) >= 2"""
CURRENT_PRODUCT_CATALOG_SQL = f"WITH {_FACTS_SQL} SELECT product_id, payload, ordinal FROM cur"
# The refreshed orders for the default cutoff: payloads before and after the second half of the product lines.
REFRESH_ENRICHED_ORDERS_SQL = f"""WITH {_FACTS_SQL},
cut AS (SELECT ordinal AS c FROM product_lines ORDER BY ordinal LIMIT 1 OFFSET (SELECT count(*) // 2 FROM product_lines)),
old AS (SELECT product_id, payload FROM lookup WHERE ordinal < (SELECT c FROM cut)
        QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ordinal DESC) = 1)
SELECT j.line_id, j.product_id, j.payload, old.payload AS old_payload,
       CASE WHEN old.product_id IS NULL THEN 'new' WHEN old.payload <> j.payload THEN 'changed' ELSE 'same' END AS change
FROM joined j LEFT JOIN old USING (product_id)"""
DAILY_PRODUCT_QUANTITIES_SQL = f"""WITH {_FACTS_SQL}
SELECT product_id, f1 AS order_date, count(*)::BIGINT AS n_lines,
       coalesce(sum(qty), 0)::BIGINT AS total_qty, (count(*) - count(qty))::BIGINT AS n_bad_qty
FROM (SELECT *, CASE WHEN regexp_matches(f3, '^-?[0-9]+$') THEN TRY_CAST(f3 AS BIGINT) END AS qty FROM joined)
GROUP BY product_id, f1"""
LATEST_PART_PER_NAME_SQL = """
SELECT p_name, p_partkey, p_brand, p_type, p_retailprice FROM part
QUALIFY row_number() OVER (PARTITION BY p_name ORDER BY p_partkey DESC) = 1"""
LINEITEM_PART_JOIN_SQL = """
SELECT l_orderkey, l_linenumber, l_partkey, l_quantity, p_name, p_brand, p_type
FROM lineitem JOIN part ON l_partkey = p_partkey WHERE p_size <= 25"""

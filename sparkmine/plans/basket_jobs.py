"""Basket mining jobs over a folder of tables.

Tables: ``basket_lines`` (``basket_no, line``) and, for order baskets, the
shared ``lineitem`` and ``part`` tables. The ``*_SQL`` constants state the
same results in SQL (a recursive level-wise search) for an independent check
at the default thresholds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.functions.sizing import broadcast_if_small
from sparkmine.operators import itemsets as ops
from sparkmine.operators.recommendations import recommend_items
from sparkmine.sources.baskets import read_baskets
from sparkmine.sources.files import load_table
from sparkmine.sources.writers import export_text
from sparkmine.sources import snapshots

DEFAULT_MIN_SUPPORT = 0.03
DEFAULT_THRESHOLDS = (0.2, 0.1, 0.05, 0.03, 0.02)


def baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_baskets(load_table(spark, tables_dir, "basket_lines", spread=True))


def read_baskets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets(spark, tables_dir)


def distinct_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.distinct_items(baskets(spark, tables_dir))


def frequent_items_job(spark: SparkSession, tables_dir: str, min_support: float = DEFAULT_MIN_SUPPORT) -> DataFrame:
    return ops.frequent_items(baskets(spark, tables_dir), min_support)


def _frequent_k(b: DataFrame, min_support: float, k: int, n: int) -> DataFrame:
    return ops.frequent_itemsets(b, min_support, n).where(F.col("size") == k)


def candidate_itemsets_job(spark: SparkSession, tables_dir: str, min_support: float = DEFAULT_MIN_SUPPORT,
                           k: int = 1) -> DataFrame:
    b = baskets(spark, tables_dir)
    n = ops.basket_count(b)
    return ops.candidate_itemsets(_frequent_k(b, min_support, k, n))


def itemset_support_job(spark: SparkSession, tables_dir: str, min_support: float = DEFAULT_MIN_SUPPORT,
                        k: int = 1) -> DataFrame:
    b = baskets(spark, tables_dir)
    n = ops.basket_count(b)
    cands = ops.candidate_itemsets(_frequent_k(b, min_support, k, n))
    return ops.itemset_support(b, cands, n)


def frequent_itemsets_job(spark: SparkSession, tables_dir: str, min_support: float = DEFAULT_MIN_SUPPORT) -> DataFrame:
    return ops.frequent_itemsets(baskets(spark, tables_dir), min_support)


def maximal_itemsets_job(spark: SparkSession, tables_dir: str, min_support: float = DEFAULT_MIN_SUPPORT) -> DataFrame:
    return ops.maximal_itemsets(ops.frequent_itemsets(baskets(spark, tables_dir), min_support))


def itemset_levels_job(spark: SparkSession, tables_dir: str, min_support: float = DEFAULT_MIN_SUPPORT) -> DataFrame:
    return ops.itemset_levels(baskets(spark, tables_dir), min_support)


def itemset_threshold_sweep_job(spark: SparkSession, tables_dir: str,
                                thresholds: tuple[float, ...] = DEFAULT_THRESHOLDS) -> DataFrame:
    return ops.threshold_sweep(baskets(spark, tables_dir), list(thresholds))


def association_rules_job(spark: SparkSession, tables_dir: str, min_support: float = DEFAULT_MIN_SUPPORT,
                          min_confidence: float = 0.3) -> DataFrame:
    b = baskets(spark, tables_dir)
    n = ops.basket_count(b)
    return ops.association_rules(ops.frequent_itemsets(b, min_support, n), n, min_confidence)


def recommend_basket_items_job(spark: SparkSession, tables_dir: str, k: int = 3, min_support: float = DEFAULT_MIN_SUPPORT,
                               min_confidence: float = 0.3) -> DataFrame:
    """The ``k`` items that the rules of all baskets most expect in each basket and that it lacks."""
    return recommend_items(baskets(spark, tables_dir), association_rules_job(spark, tables_dir, min_support, min_confidence), k)


def approx_frequent_items_job(spark: SparkSession, tables_dir: str, min_support: float = DEFAULT_MIN_SUPPORT,
                              error: float = 0.001) -> DataFrame:
    return ops.approx_frequent_items(baskets(spark, tables_dir), min_support, error)


def basket_size_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.basket_size_histogram(baskets(spark, tables_dir))


def itemset_export_line(items="items", support="support", size="size"):
    """``(a b,0.6,2)``: items, support (reads back as the same double), size."""
    return F.concat(F.lit("("), F.array_join(items, " "), F.lit(","), F.col(support).cast("string"),
                    F.lit(","), F.col(size).cast("string"), F.lit(")"))


def mine_maximal_itemsets_job(spark: SparkSession, tables_dir: str,
                              min_support: float = DEFAULT_MIN_SUPPORT) -> DataFrame:
    found = ops.maximal_itemsets(ops.frequent_itemsets(baskets(spark, tables_dir), min_support))
    return found.select(*ops.ITEMSET_COLS, itemset_export_line().alias("export_line"))


def run_mine_maximal_itemsets(spark: SparkSession, input_path: str, output: str,
                              min_support: float = DEFAULT_MIN_SUPPORT) -> DataFrame:
    """Mine basket text files and write the maximal sets into one text file.

    Fails when ``output`` exists. Every line of the input counts as a basket.
    """
    from sparkmine.sources.baskets import read_basket_files

    if snapshots.path_exists(spark, output):
        raise FileExistsError(f"output folder exists: {output}")
    found = ops.maximal_itemsets(ops.frequent_itemsets(read_basket_files(spark, input_path), min_support))
    out = found.select(*ops.ITEMSET_COLS, itemset_export_line().alias("export_line"))
    export_text(out, "export_line", output, sort_by=[F.col("size"), F.col("items")], single_file=True)
    return out


def order_baskets(spark: SparkSession, tables_dir: str, attribute: str) -> DataFrame:
    """One basket per order: the distinct values of a part attribute over its line items.

    Orders whose parts are all unknown give an empty basket and still count.
    """
    part = load_table(spark, tables_dir, "part").select(F.col("p_partkey").alias("l_partkey"),
                                                        F.col(attribute).alias("_item"))
    items = load_table(spark, tables_dir, "lineitem", spread=True).select("l_orderkey", "l_partkey")
    joined = items.join(broadcast_if_small(part, ["_item"]), "l_partkey", "left")
    return joined.groupBy("l_orderkey").agg(
        F.array_sort(F.collect_set("_item")).alias("items")).withColumnRenamed("l_orderkey", "basket_id")


def order_type_maximal_itemsets_job(spark: SparkSession, tables_dir: str, min_support: float = 0.118) -> DataFrame:
    b = order_baskets(spark, tables_dir, "p_type")
    return ops.maximal_itemsets(ops.frequent_itemsets(b, min_support))


def order_brand_frequent_itemsets_job(spark: SparkSession, tables_dir: str, min_support: float = 0.02) -> DataFrame:
    return ops.frequent_itemsets(order_baskets(spark, tables_dir, "p_brand"), min_support)


def _mining_sql(baskets_sql: str, min_support: float) -> str:
    """A recursive level-wise search in SQL: frequent sets grow by items larger than their last."""
    return f"""WITH RECURSIVE
b AS ({baskets_sql}),
nb AS (SELECT count(*)::DOUBLE AS n FROM b),
occ AS (SELECT DISTINCT unnest(items) AS item FROM b),
f1 AS (SELECT item FROM (SELECT unnest(items) AS item FROM b) GROUP BY item
       HAVING count(*) / (SELECT n FROM nb) >= {min_support}),
fs(items) AS (
    SELECT [item] FROM f1
    UNION ALL
    SELECT list_append(fs.items, f1.item) FROM fs JOIN f1 ON f1.item > fs.items[-1]
    WHERE (SELECT count(*) FROM b WHERE list_has_all(b.items, list_append(fs.items, f1.item)))
          / (SELECT n FROM nb) >= {min_support}
),
counted AS (
    SELECT fs.items, (SELECT count(*) FROM b WHERE list_has_all(b.items, fs.items))::BIGINT AS freq FROM fs
),
frequent AS (SELECT items, freq, freq / (SELECT n FROM nb) AS support, len(items)::INTEGER AS size FROM counted)"""


_BASKETS_SQL = r"""SELECT basket_no AS basket_id,
    list_sort(list_distinct(list_filter(string_split(regexp_replace(line, '\r$', ''), ' '), lambda x: x <> ''))) AS items
    FROM basket_lines"""

READ_BASKETS_SQL = _BASKETS_SQL
DISTINCT_ITEMS_SQL = f"""WITH b AS ({_BASKETS_SQL})
SELECT item, count(*)::BIGINT AS freq FROM (SELECT unnest(items) AS item FROM b) GROUP BY item"""
BASKET_SIZE_HISTOGRAM_SQL = f"""WITH b AS ({_BASKETS_SQL})
SELECT len(items)::INTEGER AS n_items, count(*)::BIGINT AS n_baskets FROM b GROUP BY 1"""
FREQUENT_ITEMS_SQL = f"""{_mining_sql(_BASKETS_SQL, DEFAULT_MIN_SUPPORT)}
SELECT * FROM frequent WHERE size = 1"""
FREQUENT_ITEMSETS_SQL = f"{_mining_sql(_BASKETS_SQL, DEFAULT_MIN_SUPPORT)} SELECT * FROM frequent"
MAXIMAL_ITEMSETS_SQL = f"""{_mining_sql(_BASKETS_SQL, DEFAULT_MIN_SUPPORT)}
SELECT * FROM frequent f WHERE NOT EXISTS (
    SELECT 1 FROM frequent g WHERE g.size = f.size + 1 AND list_has_all(g.items, f.items))"""
MINE_MAXIMAL_ITEMSETS_SQL = f"""{_mining_sql(_BASKETS_SQL, DEFAULT_MIN_SUPPORT)}
SELECT *, '(' || array_to_string(items, ' ') || ',' || support::VARCHAR || ',' || size::VARCHAR || ')' AS export_line
FROM frequent f WHERE NOT EXISTS (
    SELECT 1 FROM frequent g WHERE g.size = f.size + 1 AND list_has_all(g.items, f.items))"""
CANDIDATE_ITEMSETS_SQL = f"""{_mining_sql(_BASKETS_SQL, DEFAULT_MIN_SUPPORT)},
k1 AS (SELECT items FROM frequent WHERE size = 1)
SELECT DISTINCT list_sort(list_distinct(a.items || b.items)) AS items, 2 AS size
FROM k1 a JOIN k1 b ON a.items < b.items WHERE len(list_distinct(a.items || b.items)) = 2"""
ITEMSET_SUPPORT_SQL = f"""{_mining_sql(_BASKETS_SQL, DEFAULT_MIN_SUPPORT)},
k1 AS (SELECT items FROM frequent WHERE size = 1),
cand AS (SELECT DISTINCT list_sort(list_distinct(a.items || b.items)) AS items
         FROM k1 a JOIN k1 b ON a.items < b.items)
SELECT items, (SELECT count(*) FROM b WHERE list_has_all(b.items, cand.items))::BIGINT AS freq,
       (SELECT count(*) FROM b WHERE list_has_all(b.items, cand.items)) / (SELECT n FROM nb) AS support,
       2 AS size FROM cand"""
ASSOCIATION_RULES_SQL = f"""{_mining_sql(_BASKETS_SQL, DEFAULT_MIN_SUPPORT)},
r AS (SELECT f.items AS s, f.freq AS sf, unnest(f.items) AS consequent FROM frequent f WHERE size >= 2)
SELECT list_filter(r.s, lambda x: x <> r.consequent) AS antecedent, r.consequent,
       r.sf / (SELECT n FROM nb) AS support, r.sf / a.freq AS confidence,
       (r.sf / a.freq) / (c.freq / (SELECT n FROM nb)) AS lift
FROM r JOIN frequent a ON a.items = list_filter(r.s, lambda x: x <> r.consequent)
       JOIN frequent c ON c.items = [r.consequent]
WHERE r.sf / a.freq >= 0.3"""

RECOMMEND_BASKET_ITEMS_SQL = f"""{ASSOCIATION_RULES_SQL.replace("SELECT list_filter", ", rules AS (SELECT list_filter", 1)}),
best AS (SELECT basket_id, consequent AS item, max(confidence) AS confidence
         FROM b JOIN rules ON list_has_all(b.items, antecedent) AND NOT list_contains(b.items, consequent) GROUP BY ALL)
SELECT basket_id, rank::INTEGER AS rank, item, confidence
FROM (SELECT *, row_number() OVER (PARTITION BY basket_id ORDER BY confidence DESC, item) AS rank FROM best) WHERE rank <= 3"""

_ORDER_BASKETS_SQL = """SELECT l_orderkey AS basket_id,
    list_sort(list_distinct(list_filter(list({attr}), lambda x: x IS NOT NULL))) AS items
    FROM lineitem LEFT JOIN part ON l_partkey = p_partkey GROUP BY l_orderkey"""

ORDER_TYPE_MAXIMAL_ITEMSETS_SQL = f"""{_mining_sql(_ORDER_BASKETS_SQL.format(attr="p_type"), 0.118)}
SELECT * FROM frequent f WHERE NOT EXISTS (
    SELECT 1 FROM frequent g WHERE g.size = f.size + 1 AND list_has_all(g.items, f.items))"""
ORDER_BRAND_FREQUENT_ITEMSETS_SQL = f"""{_mining_sql(_ORDER_BASKETS_SQL.format(attr="p_brand"), 0.02)}
SELECT * FROM frequent"""

"""Command-line entry points for the text-folder jobs.

Usage (under spark-submit or plain python with pyspark installed)::

    python -m sparkmine.plans.cli index-corpus INPUT OUTPUT
    python -m sparkmine.plans.cli enrich-order-lines LOOKUP FACTS OUTPUT [--quarantine DIR]
    python -m sparkmine.plans.cli mine-maximal-itemsets INPUT OUTPUT [MIN_SUPPORT]
    python -m sparkmine.plans.cli build-similarity-state INPUT STATE_OUTPUT
    python -m sparkmine.plans.cli run-affinity-rounds ROUNDS STATE_DIR RESULT_DIR
    python -m sparkmine.plans.cli cluster-price-series INPUT OUTPUT [--rounds T] [--preference P]
    python -m sparkmine.plans.cli report-clusters PRICES RESULT OUTPUT

Jobs that keep state between rounds need ``spark.checkpoint.dir`` set to shared storage.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from sparkmine.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sparkmine")
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("index-corpus")
    p.add_argument("input")
    p.add_argument("output")
    p = sub.add_parser("enrich-order-lines")
    p.add_argument("lookup")
    p.add_argument("facts")
    p.add_argument("output")
    p.add_argument("--quarantine")
    p = sub.add_parser("mine-maximal-itemsets")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("min_support", nargs="?", type=float, default=0.03)
    p = sub.add_parser("build-similarity-state")
    p.add_argument("input")
    p.add_argument("state_output")
    p = sub.add_parser("run-affinity-rounds")
    p.add_argument("rounds", type=int)
    p.add_argument("state_dir")
    p.add_argument("result_dir")
    p = sub.add_parser("refine-clusters")
    p.add_argument("rounds", type=int)
    p.add_argument("state_dir")
    p.add_argument("result_dir")
    p = sub.add_parser("cluster-price-series")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("--rounds", type=int, default=10)
    p.add_argument("--preference", type=float)
    p = sub.add_parser("cluster-many-series")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("--preference", type=float)
    p = sub.add_parser("report-clusters")
    p.add_argument("prices")
    p.add_argument("result")
    p.add_argument("output")
    args = parser.parse_args(argv)

    own = SparkSession.getActiveSession() is None
    spark = build_session(app_name=f"sparkmine-{args.job}")
    if args.job == "index-corpus":
        from sparkmine.plans.text_jobs import run_index_corpus
        run_index_corpus(spark, args.input, args.output)
    elif args.job == "enrich-order-lines":
        from sparkmine.plans.order_jobs import run_enrich_order_lines
        run_enrich_order_lines(spark, args.lookup, args.facts, args.output, args.quarantine)
    elif args.job == "mine-maximal-itemsets":
        from sparkmine.plans.basket_jobs import run_mine_maximal_itemsets
        run_mine_maximal_itemsets(spark, args.input, args.output, args.min_support)
    elif args.job == "build-similarity-state":
        from sparkmine.plans.series_jobs import run_build_similarity_state
        run_build_similarity_state(spark, args.input, args.state_output)
    elif args.job == "run-affinity-rounds":
        from sparkmine.plans.series_jobs import run_affinity_rounds
        run_affinity_rounds(spark, args.rounds, args.state_dir, args.result_dir)
    elif args.job == "refine-clusters":
        from sparkmine.plans.series_jobs import run_refine_clusters
        run_refine_clusters(spark, args.rounds, args.state_dir, args.result_dir)
    elif args.job == "cluster-price-series":
        from sparkmine.plans.series_jobs import run_cluster_price_series
        run_cluster_price_series(spark, args.input, args.output, args.rounds, args.preference)
    elif args.job == "cluster-many-series":
        from sparkmine.plans.series_jobs import run_cluster_many_series
        run_cluster_many_series(spark, args.input, args.output, args.preference)
    elif args.job == "report-clusters":
        from sparkmine.plans.series_jobs import run_report_cluster_files
        run_report_cluster_files(spark, args.prices, args.result, args.output)
    if own:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())

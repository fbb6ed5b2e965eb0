"""Job steps: batched metric publishing, ER export files, the warehouse build's row counts."""

from __future__ import annotations

import glob
import json
import os

from quarry.operators import runstats as A
from quarry.plans import lineage as LP
from quarry.plans import runlog as RP
from quarry.plans import warehouse as WP


def test_metrics_are_published_in_batches_of_at_most_25(spark, data_dir, workdir):
    metrics = RP.run_metrics_publish(spark, data_dir)
    out = f"{workdir}/sent"
    os.makedirs(out)

    def send(batch):
        with open(f"{out}/{os.getpid()}-{id(batch)}-{len(os.listdir(out))}.json", "w") as fh:
            json.dump(len(batch), fh)

    A.publish_in_batches(metrics, send)
    sizes = [json.load(open(p)) for p in glob.glob(f"{out}/*.json")]
    assert sizes and max(sizes) <= 25
    assert sum(sizes) == metrics.count()


def test_er_export_writes_three_csvs_and_skips_relationships_without_manifest(spark, data_dir, workdir):
    LP.er_extract(spark, data_dir, output=f"{workdir}/with")
    assert {os.path.basename(p) for p in glob.glob(f"{workdir}/with/*")} == {"entities", "columns", "relationships"}
    header = open(sorted(glob.glob(f"{workdir}/with/entities/part-*.csv"))[0], encoding="utf-8").readline()
    assert header.startswith("project,unique_id,kind")
    LP.er_extract(spark, data_dir, output=f"{workdir}/without", with_manifest=False)
    assert {os.path.basename(p) for p in glob.glob(f"{workdir}/without/*")} == {"entities", "columns"}


def test_warehouse_build_row_counts(spark, data_dir, workdir):
    counts = {r["model"]: r["row_count"] for r in WP.warehouse_build(spark, data_dir, root=workdir).collect()}
    feeds = {"stg_customers": "customer_feed", "stg_products": "product_feed", "stg_orders": "order_headers",
             "stg_order_items": "order_lines"}
    for model, feed in feeds.items():
        assert counts[model] == spark.read.parquet(f"{data_dir}/{feed}.parquet").count()
    assert counts["fact_orders"] == counts["stg_orders"]
    assert counts["fact_order_items"] == counts["stg_order_items"]
    assert counts["dim_customers"] == WP.customer_dimension(spark, data_dir).count()
    assert counts["dim_products"] == WP.product_dimension(spark, data_dir).count()
    report = spark.read.parquet(f"{workdir}/_quality_report")
    assert report.count() == 16

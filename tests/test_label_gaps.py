"""Unmapped report labels, on reports made up for the test and on whole tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from pitlake import jobs, store
from pitlake.sources.label_gaps import label_gaps
from tests.builders import ALIAS_SCHEMA, CELL_SCHEMA, D, FILE_SCHEMA, aliases, report_file

POWER = "date,state,energy_met_mu,peak_demand_met_mw\n"


def test_gaps_of_each_feed(spark):
    files = spark.createDataFrame([
        report_file(1, "posoco", "2024-01-01", POWER + "2024-01-01,Asom,5,x\n2024-01-01,Goa,7,8\nnever,Asom,2,\n"),
        report_file(2, "posoco", "2024-01-02", POWER + "2024-01-02, Asom ,,9\n2024-01-02,Nowhere,-,n/a\n2024-01-02,,4,4\n"),
        # A mapped state without a date: the whole file is set aside.
        report_file(3, "posoco", "2024-01-03", POWER + "soon,Goa,7,8\n2024-01-03,Asom,100,1\n"),
        report_file(4, "gst", "2024-02-01", "commodity,hsn,eway_count,eway_value_cr\n,Iron  ORE,3,\nsteel rods,,1,2\n"),
        report_file(5, "posoco", "2024-01-05", b"%PDF-"),
    ], FILE_SCHEMA)
    uri = files.where("file_id = 5").first().uri
    cells = spark.createDataFrame([(uri, 0, 0, ["State", "Energy Met"]), (uri, 0, 1, ["Asom", "1,000"]),
                                   (uri, 0, 2, ["Goa", "3"])], CELL_SCHEMA)
    known = aliases(spark, [("posoco", "Goa", ["Goa"]), ("posoco", "Asam", ["Assam"]), ("posoco", "ASSOM", ["Assam"]),
                            ("gst", "steel", ["Metals"])])
    got = {tuple(r) for r in label_gaps(files, cells, known).collect()}
    assert got == {
        ("posoco", "Asom", 3, D("2024-01-01"), D("2024-01-05"), 1007.0, "Asam"),  # one edit from both, listed first
        ("gst", "iron ore", 1, D("2024-02-01"), D("2024-02-01"), None, "steel")}
    none = label_gaps(files, cells, spark.createDataFrame([], ALIAS_SCHEMA)).collect()
    assert {r.closest_alias for r in none} == {None} and len(none) == 4


def test_nothing_remains_once_gaps_are_aliases(spark, sf0001):
    gaps = store.write_table(jobs.label_gaps(spark, sf0001), "gaps")
    assert gaps.count() > 0
    added = gaps.select(F.col("source").alias("feed"), F.col("label").alias("alias"), F.lit(10_000).alias("ordinal"),
                        F.array(F.lit("X")).alias("targets"))
    tables = {n: store.read_table(spark, sf0001, n) for n in ("report_files", "cell_rows", "label_aliases")}
    both = tables["label_aliases"].select("feed", "alias", "ordinal", "targets").unionByName(added)
    # A date that only now counts can set a file aside, but no label is left.
    assert label_gaps(tables["report_files"], tables["cell_rows"], both).count() == 0

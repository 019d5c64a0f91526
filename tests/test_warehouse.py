"""Loading the star into catalog tables: dimensions replaced, one month appended."""

from pyspark.sql import functions as F

from starforge.plans.star import star_with_dates
from starforge.plans.warehouse import export_to_catalog, new_database_name
from starforge.sources.sinks import qualified


def test_export_one_month_then_another(spark, small_dir, tmp_path):
    tables = star_with_dates(spark, small_dir)
    db = new_database_name()
    report = {r["table_name"]: r for r in export_to_catalog(
        spark, tables, db, str(tmp_path / "wh"), create=True, month=(2016, 4)).collect()}
    april = tables["fact_immigration"].where("report_year = 2016 AND report_month = 4").count()
    assert report["fact_immigration"]["rows"] == april and report["fact_immigration"]["mode"] == "append"
    assert report["dim_country"]["rows"] == tables["dim_country"].count()
    export_to_catalog(spark, tables, db, str(tmp_path / "wh"), month=(2016, 5))
    export_to_catalog(spark, tables, db, str(tmp_path / "wh"), month=(2016, 5))
    fact = spark.table(qualified(db, "fact_immigration"))
    may = tables["fact_immigration"].where("report_year = 2016 AND report_month = 5").count()
    months = {(r[0], r[1]): r[2] for r in fact.groupBy("report_year", "report_month").count().collect()}
    assert months == {(2016, 4): april, (2016, 5): 2 * may}
    dims = spark.table(qualified(db, "dim_country"))
    assert dims.count() == tables["dim_country"].count()
    assert dims.where(F.col("code").isNull()).count() == 0

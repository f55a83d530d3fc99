"""City names, order documents and the lakehouse build."""

import pytest

from tests.conftest import SIZES, assert_same, folder
from tidemark.plans import cities, documents, lakehouse
from tidemark.sources.tables import read_log


@pytest.mark.parametrize("sf", SIZES)
@pytest.mark.parametrize("job,sql", [
    (cities.city_name_standardize, cities.CITY_NAME_STANDARDIZE_SQL),
    (lakehouse.lakehouse_sales_build, lakehouse.LAKEHOUSE_SALES_BUILD_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_jobs(spark, duck, sf, job, sql):
    assert assert_same(job(spark, folder(sf)), duck(sf), sql)


def plain(value):
    """Rows and structs as tuples, so both engines' results compare."""
    if isinstance(value, dict):
        return tuple(map(plain, value.values()))
    return tuple(map(plain, value)) if isinstance(value, (list, tuple)) else value


@pytest.mark.parametrize("sf", SIZES)
def test_order_documents(spark, duck, sf):
    got = sorted(plain(tuple(documents.order_documents(spark, folder(sf)).collect())))
    want = sorted(plain(duck(sf).sql(documents.ORDER_DOCUMENTS_SQL).fetchall()))
    assert got == want and any(not x for r in got for x in r[4:]) and any(len(r[4]) > 1 for r in got)


def test_commonest_spelling_is_the_standard(spark):
    rows = [("SP", "sao paulo")] * 3 + [("SP", "São  Paulo ")] * 3 + [("SP", "SAO PAULO")] * 2 + [
        ("RJ", "Sao Paulo"), (None, "Mogi-Guaçu"), (None, "mogi-guacu"), (None, "mogi guacu"), ("SP", None), ("SP", " ")]
    places = spark.createDataFrame(rows, "state string, city string")
    out = {(r["state"], r["city"]): (r["rows"], r["standard_city"]) for r in cities.standard_names(places).collect()}
    assert out == {("SP", "sao paulo"): (3, "São  Paulo "), ("SP", "São  Paulo "): (3, "São  Paulo "), ("SP", "SAO PAULO"): (2, "São  Paulo "),
                   ("RJ", "Sao Paulo"): (1, "Sao Paulo"), (None, "Mogi-Guaçu"): (1, "Mogi-Guaçu"), (None, "mogi-guacu"): (1, "Mogi-Guaçu"),
                   (None, "mogi guacu"): (1, "mogi guacu"), ("SP", " "): (1, " ")}
    named = cities.standardize(places.toDF("x_state", "x_city"), "x", cities.standard_names(places))
    assert named.count() == len(rows) and {r["x_city"] for r in named.collect()} == {
        "São  Paulo ", "Sao Paulo", "Mogi-Guaçu", "mogi guacu", " ", None}


def test_arrival_order_and_repeats_change_nothing(spark, tmp_path):
    log = read_log(spark, folder("sf0.001"))
    rows = lambda df: sorted(map(str, df.collect()))
    first = lakehouse.build_lakehouse(spark, log, str(tmp_path / "a"), "first")
    second = lakehouse.build_lakehouse(spark, log.unionByName(log.limit(100)).repartition(5, "offset"), str(tmp_path / "b"), "second")
    assert rows(first) == rows(second) != []
    assert spark.table("silver.quarantine_first").count() > 0
    assert spark.table("bronze.change_log_first").count() == log.select("topic", "partition", "offset").distinct().count()

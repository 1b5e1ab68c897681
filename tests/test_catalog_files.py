"""Catalog tables and department feeds that go through CSV files."""

from __future__ import annotations

import math
import os

from larder.plans import catalog
from larder.sources.csv_feed import write_feed_csv
from larder.sources.tables import fresh_dir, read_table

PRODUCT = [f.name for f in catalog.PRODUCT_SCHEMA.fields]


def _product(spark, rows):
    blank = dict.fromkeys(PRODUCT)
    return spark.createDataFrame([tuple((blank | r).values()) for r in rows], ", ".join(f"{c} string" for c in PRODUCT))


def test_load_catalog_types_values_and_lists_what_it_cannot_read(spark):
    odd = 'a, "b"\n\\é  '
    product = _product(spark, [
        {"id": "7", "name": odd, "store": " A", "ingred": "", "serv_size": odd, "calories": "0", "protein": "1.5E2", "tot_serv": "NaN", "labels": "{'Gluten_Free', 'x'}"},
        {"id": "8", "name": "name", "store": "", "ingred": " ", "calories": "1,200", "sodium": "Infinity", "sugars": " 5 ", "protein": "5d", "labels": "set()"},
        {"id": "x9", "name": "id", "calories": "", "sodium": "1e999"}])
    store = spark.createDataFrame([("1", "A", odd, None, "", "02143"), ("2", "B", "x", "y", "z", "60615-0001")], "id string, name string, address string, city string, state string, zipcode string")
    out = fresh_dir(spark, "load")
    items, branches = catalog.load_catalog(spark, catalog.export_catalog(product, store, out + "/export"), out)
    assert items.schema == catalog.PRODUCT_SCHEMA and branches.schema == catalog.STORE_SCHEMA
    found = {r.name: r for r in items.collect()}
    first, second, third = found[odd], found["name"], found["id"]
    assert (first.id, first.store, first.ingred, first.serv_size, first.calories, first.protein, first.tot_serv) == (7, " A", None, odd, 0.0, 150.0, None)
    assert first.labels == ["gluten free", "x"] and second.labels is None
    assert (second.store, second.ingred, second.calories, second.sodium, second.sugars, second.protein) == ("", " ", None, None, 5.0, None)
    assert (third.id, third.store, third.calories) == (None, None, None)
    assert sorted(tuple(r)[1:] for r in branches.collect()) == [("A", odd, None, "", "02143"), ("B", "x", "y", "z", "60615-0001")]
    unread = sorted(tuple(r) for r in spark.read.parquet(out + "/unread").collect())
    assert unread == [("product", "8", "calories", "1,200"), ("product", "8", "protein", "5d"), ("product", "8", "sodium", "Infinity"),
                      ("product", "x9", "id", "x9"), ("product", "x9", "sodium", "1e999")]


def test_a_stored_catalog_comes_back_equal(spark, odd_dir):
    stored, branches = (read_table(spark, odd_dir, t) for t in ("catalog_items", "catalog_branches"))
    out = fresh_dir(spark, "load")
    items, stores = catalog.load_catalog(spark, catalog.export_catalog(stored, branches, out + "/export"), out)
    numbers = ["id", "calories", "sodium", "sugars", "tot_serv"]
    expected = sorted([tuple(None if isinstance(v, float) and not math.isfinite(v) else v for v in r) for r in stored.select("name", "store", *numbers).collect()], key=str)
    assert sorted(map(tuple, items.select("name", "store", *numbers).collect()), key=str) == expected
    assert sorted(map(tuple, stores.collect()), key=str) == sorted(map(tuple, branches.select(stores.columns).collect()), key=str)


def test_the_lowest_numbered_department_file_wins(spark):
    out = fresh_dir(spark, "shards")

    def write(name, *rows):
        write_feed_csv(spark.createDataFrame(rows, "seq string, id string, name string"), f"{out}/in/{name}")

    write("10.csv", ("1", "007", "ten"), ("2", "7", ""), ("5", "a", "late"))
    write("2.csv", ("9", "007", 'two, "2"\n'), ("4", "b", None), ("3", "b", "first"))
    # A plain file, as a crawler leaves it, beside the folders.
    with open(os.path.join(out.removeprefix("file:"), "in", "0.csv"), "w") as file:
        file.write("seq,id,name\n6,a, zero \n")
    merged = catalog.merge_shard_files(spark, f"{out}/in", ["seq", "id", "name"], f"{out}/merged")
    assert sorted(map(tuple, merged.collect())) == [(0, 6, "a", " zero "), (2, 3, "b", "first"), (2, 9, "007", 'two, "2"\n'), (10, 2, "7", "")]

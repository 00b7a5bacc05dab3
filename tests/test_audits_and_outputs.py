"""Column profiles, samples, quantiles and written outputs hold the right values."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from urbanflow.plans import audits, collisions, trip_analytics, weather
from urbanflow.sources.tables import RAW_TABLES, read_table, table_path


def test_profile_counts(spark, data_root):
    data_dir = f"{data_root}/odd"
    found = {(r["table_name"], r["column_name"]): (r["non_null"], r["rows"]) for r in audits.run_profile_columns(spark, data_dir).collect()}
    for table in RAW_TABLES:
        source = f"read_parquet('{table_path(data_dir, table)}')"
        columns = [c[0] for c in duckdb.sql(f"DESCRIBE SELECT * FROM {source}").fetchall()]
        counts = duckdb.sql("SELECT count(*), " + ", ".join(f'count("{c}")' for c in columns) + f" FROM {source}").fetchall()[0]
        assert [found[table, c] for c in columns] == [(n, counts[0]) for n in counts[1:]]


def test_profile_of_files_without_statistics(spark, scratch):
    flat = pa.table({"n": [1, None, 3], "text": [None, None, "a"]})
    nested = flat.add_column(0, "list", [[[1], None, []]])
    for name, rows, statistics in (("with", flat, True), ("without", flat, False), ("nested", nested, True)):
        pq.write_table(rows, f"{scratch}/{name}.parquet", write_statistics=statistics)
        found = audits.profile_tables(spark, scratch, [name]).orderBy("position").collect()
        assert [(r["column_name"], r["data_type"], r["non_null"], r["rows"]) for r in found] == [("list", "array<bigint>", 2, 3)][:name == "nested"] + [
            ("n", "bigint", 2, 3), ("text", "string", 1, 3)]


def test_sample_is_part_of_the_table(spark, data_root):
    rows = read_table(spark, f"{data_root}/sf0.01", "collisions")
    sample = collisions.sample_collisions(rows, 100)
    assert sample.count() == 100
    assert sample.exceptAll(rows).count() == 0


def test_earliest_collisions_cut_inside_a_date(spark, data_root):
    rows = read_table(spark, f"{data_root}/odd", "collisions")
    in_order = sorted(((r["crash_date"] is None, str(r["crash_date"]), r["collision_id"]) for r in rows.collect()))
    busy = next(i for i in range(200, len(in_order)) if in_order[i - 1][1] == in_order[i][1])
    undated = sum(r[0] for r in in_order)
    for n in (busy, len(in_order) - undated // 2):
        found = collisions.earliest_collisions(rows, n)
        assert sorted(((r["crash_date"] is None, str(r["crash_date"]), r["collision_id"]) for r in found.collect())) == in_order[:n]


def test_fare_quantiles_are_near_the_exact_ones(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    tables = " UNION ALL ".join(f"SELECT fare_amount, store_and_fwd_flag, source_file FROM read_parquet('{table_path(data_dir, t)}')"
                                for t in ("taxi_trips", "taxi_trips_coords"))
    ranks = f"""SELECT source_file, list(fare_amount ORDER BY fare_amount) FROM ({tables})
        WHERE store_and_fwd_flag IS DISTINCT FROM 'store_and_fwd_flag' AND fare_amount IS NOT NULL GROUP BY 1"""
    fares = dict(duckdb.sql(ranks).fetchall())
    found = [r for r in trip_analytics.run_approx_fare_quantiles_by_month(spark, data_dir).collect() if r["year"]]
    assert found
    for r in found:
        own = fares[f"taxi_data_{r['month']:02d}-{r['year']}.csv"]
        for share, value in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            below, upto = sum(f < value for f in own), sum(f <= value for f in own)
            assert below - 1 <= len(own) * share * 1.02 and upto + 1 >= len(own) * share * 0.98


def test_written_outputs_equal_the_cleaned_tables(spark, data_root, scratch):
    data_dir = f"{data_root}/odd"
    for _ in range(2):
        written = collisions.write_clean_collisions(spark, data_dir, f"{scratch}/collisions")
        cleaned = collisions.run_clean_collisions(spark, data_dir)
        assert written.exceptAll(cleaned).count() == cleaned.exceptAll(written).count() == 0
    hours = weather.write_clean_hourly_weather(spark, 2016, 2017, data_dir, f"{scratch}/weather")
    cleaned = weather.clean_hourly_weather(read_table(spark, data_dir, "hourly_weather"), 2016, 2017)
    assert hours.count() > 8000
    assert hours.exceptAll(cleaned).count() == cleaned.exceptAll(hours).count() == 0

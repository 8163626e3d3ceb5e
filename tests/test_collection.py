"""Tests for the collection jobs' side outputs and restart behaviour."""

import shutil
from datetime import date
from pathlib import Path

import pytest

from chartverse.operators.joins import DataValidationError
from chartverse.plans import catalog, charts, collection, content, lyrics, words
from chartverse.sources.tables import SchemaMismatch
from tests.awkward_tables import edge_case_tables, hour, week
from tests.support import (
    assert_same_rows,
    data_files,
    reference_sql_rows,
    stopped_before,
    write_tables,
)

BACKFILLED = [
    (1, week(20), 1, '"Quoted", too', "RE-\r\nENTRY"),
    (1, week(20), 2, "", "\\N"),
    (4, week(20), 1, None, None),
    (4, week(20), 2, "null", "Flo & Gus"),
    (1, date(1958, 12, 27), 1, "First Week", "Ann"),
]


def test_chart_backfill_stores_each_missing_week_once(spark, awkward_dir, tmp_path):
    with stopped_before("chart_weeks/"):
        charts.chart_backfill(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        charts.chart_backfill(spark, awkward_dir, str(tmp_path)), BACKFILLED
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/rowless_pages").select("page_id"), [(3,), (5,)]
    )
    (file,) = tmp_path.glob("chart_weeks/*/chart_date=1958-12-27/*.csv")
    assert file.read_text() == "chart_id,chart_rank,song,artist\n1,1,First Week,Ann\n"

    files = data_files(tmp_path / "chart_weeks")
    assert_same_rows(
        charts.chart_backfill(spark, awkward_dir, str(tmp_path)), BACKFILLED
    )
    assert data_files(tmp_path / "chart_weeks") == files

    next_week_df = charts.chart_backfill(
        spark, awkward_dir, str(tmp_path), as_of=date(2022, 5, 4)
    )
    assert_same_rows(
        next_week_df, [*BACKFILLED, (1, date(2022, 4, 30), 1, "Too New", "Ann")]
    )


def test_invalid_records_are_quarantined_with_source_file_path(
    spark, awkward_dir, tmp_path
):
    charts.chart_files_combine(spark, awkward_dir, str(tmp_path))
    rerun_df = charts.chart_files_combine(spark, awkward_dir, str(tmp_path))
    assert_same_rows(rerun_df, reference_sql_rows("chart_files_combine", awkward_dir))
    invalid_df = spark.read.parquet(f"{tmp_path}/invalid_records")
    assert invalid_df.count() == sum(
        row[-1] for row in reference_sql_rows("chart_file_audit", awkward_dir)
    )
    assert_same_rows(
        invalid_df.filter("file_path LIKE '% (1).csv'").select(
            "record_num", "record", "problem"
        ),
        [
            (1, f"0,a,b,n/a,{week(3)}", "bad rank"),
            (2, "1,a,b,2,1970-02-30", "bad date"),
            (3, "2,a,b", "not five well-quoted fields"),
            (4, '3,"cut', "not five well-quoted fields"),
        ],
    )


def weekly_file(name: str, saved_at: int, chart_date: date, *songs: str) -> tuple:
    records = "".join(
        f"{index},{song},Ann,{index + 1},{chart_date}\n"
        for index, song in enumerate(songs)
    )
    return f"CHARTS_{name}.csv", 1, hour(saved_at), f",song,artist,rank,date\n{records}"


def test_upsert_into_large_table_writes_only_incremental_rows(spark, tmp_path):
    history = [
        (1, week(n), rank, f"s{rank}", "Ann", hour(0))
        for n in range(200)
        for rank in range(1, 11)
    ]
    refetched_file = weekly_file("a", 5, week(3), *"abcde")
    data_dir = write_tables(
        tmp_path / "in", chart_entries=history, chart_files=[refetched_file]
    )
    charts.chart_weeks_upsert(spark, data_dir, f"{tmp_path}/out")
    files_before = data_files(tmp_path / "out")

    next_week_file = weekly_file("b", 6, week(200), "new")
    stale_file = weekly_file("c", 4, week(3), "old")
    write_tables(tmp_path / "in", chart_files=[next_week_file, stale_file])
    upserted_df = charts.chart_weeks_upsert(spark, data_dir, f"{tmp_path}/out")
    assert upserted_df.count() == 1990 + 5 + 1
    assert sorted(
        row.title for row in upserted_df.filter("title NOT LIKE 's%'").collect()
    ) == [*"abcde", "new"]
    new_files = [
        str(file)
        for file in data_files(tmp_path / "out") - files_before
        if "merged_files" not in file.parts
    ]
    assert (
        files_before < data_files(tmp_path / "out")
        and spark.read.parquet(*new_files).count() == 2
    )


def test_catalog_refresh_succeeds_after_deleting_superseded_folders(spark, tmp_path):
    entries = [
        (1, week(0), rank, song, "Ann", hour(0))
        for rank, song in enumerate(["same", "longer"], 1)
    ]
    next_week_file = weekly_file("a", 1, week(1), "longer", "new")
    data_dir = write_tables(
        tmp_path, chart_entries=entries, chart_files=[next_week_file]
    )
    catalog.catalog_merge_refresh(spark, data_dir, f"{tmp_path}/out")
    superseded = catalog.catalog_store(spark, f"{tmp_path}/out").superseded_folders()
    assert any("batch=0" in folder for folder in superseded)
    for folder in superseded:
        shutil.rmtree(
            tmp_path.joinpath("out", "catalog_store", *Path(folder).parts[-2:])
        )
    changes = catalog.catalog_merge_refresh(spark, data_dir, f"{tmp_path}/out").select(
        "title", "change_kind"
    )
    assert_same_rows(
        changes, [("same", "unchanged"), ("longer", "updated"), ("new", "inserted")]
    )


@pytest.mark.parametrize("whole_run", [False, True])
def test_preserves_lyrics_stored_between_runs(spark, tmp_path, whole_run):
    def run_collection(as_of: date, **tables):
        data_dir = write_tables(tmp_path / "in", **tables)
        out_dir = f"{tmp_path}/out"
        if not whole_run:
            return lyrics.lyrics_backfill(spark, data_dir, out_dir)
        collection.charts_to_tokens_run(spark, data_dir, out_dir, as_of=as_of)
        return lyrics.collected_lyrics(spark, out_dir).read()

    def make_chart_entries(*songs: str) -> list[tuple]:
        return [(1, week(0), 1, song, "Ann", hour(0)) for song in songs]

    initial_tables = {
        "chart_entries": make_chart_entries("One", "Lost", "Late"),
        "stored_lyrics": [("one-ann", "la")],
    }
    unchanged = [("one-ann", "la", False), ("lost-ann", "song not found", True)]
    first_run_df = run_collection(
        date(2022, 4, 27), **dict.fromkeys(collection.INPUTS, ()) | initial_tables
    )
    assert_same_rows(first_run_df, [*unchanged, ("late-ann", "song not found", True)])
    new_lyrics = [("two-ann", "real text"), ("x-y", "orphan"), ("late-ann", None)]
    second_run_df = run_collection(
        date(2022, 5, 4),
        chart_entries=make_chart_entries("Two"),
        stored_lyrics=new_lyrics,
    )
    assert_same_rows(second_run_df, unchanged + [(*row, False) for row in new_lyrics])


@pytest.mark.parametrize(
    "job, complaint, clean_rows",
    [
        (catalog.join_key_violations, "Join keys", 0),
        (catalog.song_catalog_build, "one gender.*cy", 2),
        (lyrics.lyrics_backfill, "one search answer.*p-q-r", 2),
        (content.content_tables_build, "unique keys.*a-b-c", 1),
    ],
)
def test_strict_mode_fails_on_violations_but_not_on_duplicate_rows(
    spark, awkward_dir, tmp_path, job, complaint, clean_rows
):
    with pytest.raises(DataValidationError, match=complaint):
        job(spark, awkward_dir, strict=True)
    clean_dir = write_tables(
        tmp_path,
        chart_entries=[
            (1, week(0), 1, "Song", "Ann", hour(0)),
            (1, week(0), 2, "Tune", "Ann", hour(0)),
        ]
        * 2,
        artist_tags=[("ann", "f", 1960, False)] * 2,
        lyric_hits=[(1, "Song", "Ann", "text", hour(0))] * 2,
        stored_lyrics=[("tune-ann", "la")],
    )
    assert job(spark, clean_dir, strict=True).count() == clean_rows


def expected_collection(folder: Path) -> dict[str, list[tuple]]:
    """Compute the expected tables of a full run by chaining the reference SQL queries."""
    tables = edge_case_tables()
    file_rows = reference_sql_rows(
        "chart_files_combine", write_tables(folder / "given", **tables)
    )
    tables["chart_entries"] += [
        (*row, hour(0)) for row in BACKFILLED + [row[1:6] for row in file_rows]
    ]
    lyric_rows = reference_sql_rows(
        "lyrics_backfill", write_tables(folder / "charted", **tables)
    )
    data_dir = write_tables(
        folder / "collected",
        **tables | {"stored_lyrics": [row[:2] for row in lyric_rows]},
    )
    job_by_table = {
        "charts": "normalized_charts",
        "catalog": "song_catalog_build",
        "top_artists": "top_artists_by_decade",
    }
    job_by_table |= {"corpus": "song_corpus", "tokens": "content_tables_build"}
    return {"lyrics": lyric_rows} | {
        table: reference_sql_rows(name, data_dir)
        for table, name in job_by_table.items()
    }


def test_full_run_validates_input_schemas_before_writing(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        **{name: () for name in collection.INPUTS if name != "lyric_hits"},
    )
    spark.range(1).write.parquet(f"{data_dir}/lyric_hits.parquet")
    with pytest.raises(SchemaMismatch, match="lyric_hits"):
        collection.charts_to_tokens_run(spark, data_dir, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()

"""Tests for digest-based source sync and change tracking in the lyrics table."""

import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from chartverse.plans import lyrics
from chartverse.sources.tables import small_table
from chartverse.sources.tracked import TrackedTable
from tests.awkward_tables import hour, week
from tests.support import (
    assert_same_rows,
    data_files,
    executed_plans,
    stopped_before,
    write_tables,
)

NOT_FOUND_MESSAGE = "song not found"


def write_input_tables(folder: Path) -> str:
    titles = ["Kept", "Edited", "Misspelt Title", "Looked Up"]
    write_tables(
        folder,
        stored_lyrics=[
            ("kept-ann", "la"),
            ("misspelt title-ann", NOT_FOUND_MESSAGE),
            ("edited-ann", ""),
        ],
    )
    return write_tables(
        folder,
        chart_entries=[(1, week(0), 1, title, "Ann", hour(0)) for title in titles],
        stored_lyrics=[("elsewhere-bo", "di")],
        lyric_hits=[
            (1, "Looked Up", "Ann", "\nfound", hour(0)),
            (2, "Mispelt Title", "Ann", "\nrescued", hour(0)),
        ],
    )


def overwrite_stored_lyrics(
    data_dir: str, lyrics_by_song_id: dict[str, str | None]
) -> None:
    table = pa.table(
        {"song_id": list(lyrics_by_song_id), "lyrics": list(lyrics_by_song_id.values())}
    )
    pq.write_table(table, f"{data_dir}/stored_lyrics.parquet/part-0.parquet")


def get_lyrics_scan_columns(plans: list[str]) -> list[str]:
    """Return the read schema of each file scan that includes the lyrics column."""
    return re.findall(r"ReadSchema: (.*\blyrics:.*)", "\n".join(plans))


def test_backfill_writes_lyrics_once_and_skips_lyrics_scan_when_unchanged(
    spark, tmp_path
):
    data_dir = write_input_tables(tmp_path / "in")
    output_dir = tmp_path / "out"
    write_tables(
        tmp_path / "in",
        chart_entries=[(1, week(1), 1, f"New {n}", "Ann", hour(0)) for n in range(9)],
    )
    rows = lyrics.lyrics_backfill(spark, data_dir, str(output_dir)).collect()
    assert (
        sum(pq.read_metadata(file).num_rows for file in data_files(output_dir))
        == len(rows)
        == 14
    )
    with executed_plans(spark) as plans:
        rerun_df = lyrics.lyrics_backfill(spark, data_dir, str(output_dir))
    assert plans and not get_lyrics_scan_columns(plans)
    assert_same_rows(rerun_df, rows)


def test_changes_since_pushes_down_version_filter_to_every_lyrics_scan(spark, tmp_path):
    schema = "song_id string, lyrics string"
    table = TrackedTable(spark, str(tmp_path), schema, ["song_id"])
    table.insert(
        small_table(spark, [(f"song {n}", "first") for n in range(40)], schema)
    )
    table.update(
        small_table(spark, [(f"song {n}", "second") for n in range(3)], schema)
    )
    table.update(small_table(spark, [("song 0", "third")], schema))

    with executed_plans(spark) as plans:
        changes = table.changes_since(0).collect()
    latest_change = ("song 0", "third", "updated", 2)
    assert_same_rows(
        changes,
        [
            latest_change,
            ("song 1", "second", "updated", 1),
            ("song 2", "second", "updated", 1),
        ],
    )
    pushed_filters = re.findall(r"(.*)\nReadSchema: .*\blyrics:", "\n".join(plans))
    assert pushed_filters and all(
        "GreaterThan(changed,0)" in scan_filters for scan_filters in pushed_filters
    )
    assert_same_rows(table.changes_since(1), [latest_change])
    assert table.changes_since(2).isEmpty()


def test_sync_reads_only_changed_files_and_writes_only_changed_rows(spark, tmp_path):
    data_dir = write_input_tables(tmp_path / "in")
    output_dir = tmp_path / "out"
    table = lyrics.collected_lyrics(spark, str(output_dir))
    initial_changes = [
        ("looked up-ann", "found", True, "inserted", 1),
        ("misspelt title-ann", "rescued", False, "updated", 2),
    ]
    assert_same_rows(
        lyrics.lyrics_changes(spark, data_dir, str(output_dir)), initial_changes
    )

    overwrite_stored_lyrics(
        data_dir,
        {
            "kept-ann": "la",
            "misspelt title-ann": NOT_FOUND_MESSAGE,
            "edited-ann": None,
            "new-cy": "da",
        },
    )
    with stopped_before("batch=3/"):
        lyrics.lyrics_backfill(spark, data_dir, str(output_dir))
    scanned_files = []

    def scan_files(files: list[str]):
        scanned_files.extend(Path(file).name for file in files)
        return spark.read.parquet(*files).selectExpr("*", "false AS added")

    with stopped_before("_followed"):
        table.follow(f"{data_dir}/stored_lyrics.parquet", scan_files)
    with executed_plans(spark) as plans:
        table.follow(f"{data_dir}/stored_lyrics.parquet", scan_files)
    assert scanned_files == ["part-0.parquet"] * 2 and table.version() == 3
    assert "source_digest" in "".join(plans) and not any(
        "source_digest" in columns for columns in get_lyrics_scan_columns(plans)
    )

    # The source row is still "song not found", so it counts as unchanged and does not overwrite the recovered lyrics.
    later_changes = [
        ("edited-ann", None, False, "updated", 3),
        ("new-cy", "da", False, "inserted", 3),
    ]
    assert_same_rows(table.changes_since(2), later_changes)
    assert_same_rows(table.changes_since(0), initial_changes + later_changes)

    overwrite_stored_lyrics(
        data_dir, {"misspelt title-ann": "from the source", "new-cy": "do"}
    )
    result_df = lyrics.retry_missed_lyrics(spark, data_dir, str(output_dir))
    assert (
        "misspelt title-ann",
        "from the source",
        None,
        None,
    ) in result_df.collect() and result_df.count() == 6
    change_kinds = [
        dict(table.changes_since(version).select("song_id", "change_kind").collect())[
            "new-cy"
        ]
        for version in (2, 3)
    ]
    assert change_kinds == ["inserted", "updated"]

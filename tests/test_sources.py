"""Readers: header normalisation, synonyms and defaults, union by name, and CSV discovery.

The CSV files below are made up for the tests.
"""

from __future__ import annotations

import csv
import io

import pytest
from pyspark.sql import functions as F

from fixturecast.plans import jobs
from fixturecast.sources import loading, readers
from fixturecast.tables import Tables


def _write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)
    return str(path)


def test_results_csv_binds_by_name_and_fills_defaults(spark, tmp_path):
    path = _write(
        tmp_path / "feed" / "results.csv",
        " Away_Team ,match_id,league_id,DATE,home_team,home_score,away_score,ingested_at\n"
        "Borduria,1,7,2020-01-01,Atlantis,2,1,2024-01-01 00:00:00\n",
    )
    row = readers.read_csv(spark, path, "match_results").first()
    assert (row["home_team"], row["away_team"], row["league_id"]) == ("Atlantis", "Borduria", 7)
    assert row["tournament"] == "Unknown" and row["neutral"] is False
    assert row["city"] is None


def test_profile_and_draw_synonyms(spark, tmp_path):
    profiles = _write(
        tmp_path / "p" / "teams.csv",
        "Country,league_id,fifa rank pre tournament,source\nAtlantis,1,12,train\n",
    )
    row = readers.read_csv(spark, profiles, "team_profiles").first()
    assert row["team"] == "Atlantis" and row["pre_tournament_rank"] == 12.0 and row["version"] == 0
    draw = _write(tmp_path / "d" / "draw.csv", "league_id,slot_no,Team,Group\n1,0,Atlantis,A\n")
    row = readers.read_csv(spark, draw, "draw_slots").first()
    assert (row["team"], row["group_letter"], row["is_placeholder"]) == ("Atlantis", "A", False)


def test_sources_union_by_name_and_skip_missing(spark, tmp_path):
    a = _write(tmp_path / "a" / "train.csv", "team,league_id,rank,source\nAtlantis,1,3,train\n")
    b = _write(tmp_path / "b" / "test.csv", "source,league_id,team,version\ntest,1,Borduria,2026\n")
    rows = {r["team"]: r for r in readers.read_sources(spark, [a, b, str(tmp_path / "none.csv")], "team_profiles").collect()}
    assert rows["Atlantis"]["rank"] == 3.0 and rows["Atlantis"]["source"] == "train"
    assert rows["Borduria"]["version"] == 2026 and rows["Borduria"]["rank"] is None


def test_discover_csv_by_hint_then_largest(spark, tmp_path):
    _write(tmp_path / "x" / "b_results.csv", "a\n1\n")
    _write(tmp_path / "x" / "a_results.csv", "a\n1\n")
    _write(tmp_path / "x" / "sub" / "big.csv", "a\n" + "1\n" * 100)
    found = readers.discover_csv(spark, str(tmp_path / "x"), ("RESULTS",))
    assert found.endswith("a_results.csv")
    assert readers.discover_csv(spark, str(tmp_path / "x"), ("nothing",)).endswith("big.csv")


# Made-up cells with everything that a text format may trip over.
CELLS = ["plain", 'say "hi"', "a,b", "two\nlines", "back\\slash\\", "\ttab ", " padded ", "", None, "É Straße", '"', "\\N", "cr\r\nlf"]


def _csv_text(header, rows, ending="\n"):
    """Comma-separated text; null is an empty cell and empty text a quoted one."""
    out = io.StringIO()
    writer = csv.writer(out, lineterminator=ending, quoting=csv.QUOTE_NOTNULL)
    csv.writer(out, lineterminator=ending).writerow(header)
    writer.writerows(rows)
    return out.getvalue()


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_cells_arrive_unchanged(spark, tmp_path, ending):
    rows = [(i, cell, 7) for i, cell in enumerate(CELLS)]
    (tmp_path / "a b+c").mkdir()
    with open(tmp_path / "a b+c" / "one%20[1].csv", "w", newline="") as file:
        file.write(_csv_text(["Match_ID", " city", "league_id"], rows[:6], ending))
    with open(tmp_path / "two.csv", "w", newline="") as file:
        file.write(_csv_text(["LEAGUE_ID ", "City", "match_id"], [r[::-1] for r in rows[6:]], ending))
    found = readers.read_folder(spark, str(tmp_path), "match_results").select("match_id", "city", "league_id").collect()
    assert sorted(map(tuple, found)) == rows


def test_files_of_any_split_load_into_the_clean_tables(spark, odd, tmp_path):
    tables = Tables(spark, odd)
    feeds = {"contests": tables.match_results, "profiles": tables.team_profiles, "slots": tables.draw_slots}
    for name, feed in feeds.items():
        rows = [tuple(r) for r in feed.select(*(F.col(c).cast("string") for c in feed.columns)).collect()]
        for i in range(3):
            order = sorted(range(len(feed.columns)), key=lambda c: (c * 7 + i * 3) % 11)
            (tmp_path / name / str(i)).mkdir(parents=True)
            with open(tmp_path / name / str(i) / "part.csv", "w", newline="") as file:
                file.write(_csv_text([feed.columns[c].upper() + " " * i for c in order], [[r[c] for c in order] for r in rows[i::3]]))
    out = str(tmp_path / "out")
    report = loading.load_source_files(spark, {n: str(tmp_path / n) for n in feeds}, tables.team_aliases, out).collect()
    wanted = {"contests": jobs.clean_results, "profiles": jobs.latest_team_profiles, "slots": jobs.clean_draw}
    for name, job in wanted.items():
        want, got = job(spark, odd), spark.read.parquet(f"{out}/{name}")
        assert sorted(map(str, got.select(*want.columns).collect())) == sorted(map(str, want.collect()))
        assert sum(r["rows_read"] for r in report if r["dataset"] == name) == feeds[name].count()
        assert sum(r["rows_written"] for r in report if r["dataset"] == name) == got.count()


def test_a_dataset_without_files_is_an_error(spark, tmp_path):
    for name in ("contests", "profiles", "slots"):
        (tmp_path / name).mkdir()
    with pytest.raises(FileNotFoundError):
        loading.load_source_files(spark, {n: str(tmp_path / n) for n in loading.DATASETS}, None, str(tmp_path / "out"))

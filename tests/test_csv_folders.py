"""Folders of CSV files with drifting headers and mixed encodings, made up for the test."""

from __future__ import annotations

import random

import pytest

from pitchside.plans import imports, jobs
from pitchside.sources.csv_folders import read_lines, typed_columns

MATCHES = {
    "seasons/L1/League Season 2526.csv": ("latin-1", "Date,HomeTeam,AwayTeam,FTHG,Referee\n01/08/25,Málaga, Köln ,2,\n,,,,\nTBD,\"A \"\"B\"\", C\",b\\,3.0,J Ö\n"),
    "seasons/L1/Season 2015-2016 é+%20.csv": ("utf-8", "away_team,date,home_team,result\nŁódź,2015-08-01,Málaga,2-1\n"),
    "incoming/L2/batch_25_26_r01.csv": ("utf-8-sig", "HomeTeam,Date,B365H\nKöln,02/08/2025,1.85\n"),
    "incoming/L2/empty.csv": ("utf-8", ""),
    "seasons/L1/no home.csv": ("utf-8", "Date,AwayTeam\n01/08/25,x\n01/08/25,y\n"),
    "boards/L1/top_scorers_15_16.csv": ("latin-1", "player,team,goals,xg\nJosé,Köln,3,2.5\n"),
}


def write(folder, files) -> str:
    for path, (encoding, text) in files.items():
        place = folder / path
        place.parent.mkdir(parents=True, exist_ok=True)
        place.write_bytes(text.encode(encoding))
    return str(folder)


def test_match_folder(spark, tmp_path):
    folder = write(tmp_path, MATCHES)
    found = {(r.source_file, r.line_no): r for r in imports.import_match_folder(spark, folder).collect()}
    first, second, third, *_ = MATCHES
    assert set(found) == {(first, 2), (first, 3), (first, 4), (second, 2), (third, 2)}
    r = found[first, 2]
    assert (r.Date, r.HomeTeam, r.AwayTeam, r.FTHG, r.Referee, r.FTAG) == ("01/08/25", "Málaga", " Köln ", 2, None, None)
    assert found[first, 3].HomeTeam is None
    r = found[first, 4]
    assert (r.HomeTeam, r.AwayTeam, r.FTHG, r.Referee) == ('A "B", C', "b\\", 3, "J Ö")
    r = found[second, 2]
    assert (r.Date, r.HomeTeam, r.AwayTeam, r.result) == ("2015-08-01", "Málaga", "Łódź", "2-1")
    assert (found[third, 2].HomeTeam, found[third, 2].B365H) == ("Köln", 1.85)
    store = jobs.match_store(spark, folder)
    board = store.read("board_files").first()
    assert (board.player, board.goals, board.xg, board.assists) == ("José", 3, 2.5, None)
    skipped = {r.source_file: (r.kind, r.lines, r.lacking) for r in store.read("skipped_files").collect()}
    assert skipped == {"seasons/L1/no home.csv": ("matches", 2, "HomeTeam"),
                       "boards/L1/top_scorers_15_16.csv": ("scorers", 1, "Date, HomeTeam")}
    listed = {r.source_file: r.kind for r in imports.list_folder(spark, folder).collect()}
    assert listed[third] == "matches" and len(listed) == len(MATCHES) - 1


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig", "latin-1"])
def test_column_order_and_encoding_change_no_value(spark, tmp_path, encoding):
    columns = {"Date": "01/08/25", "HomeTeam": "Besançon", "AwayTeam": "Köln", "FTHG": "1", "HS": "12", "B365A": "3.4"}
    names = list(columns)
    random.Random(4).shuffle(names)
    folder = write(tmp_path, {"seasons/L1/a.csv": (encoding, f"{','.join(names)}\n{','.join(columns[n] for n in names)}\n")})
    r = imports.import_match_folder(spark, folder).first()
    assert (r.Date, r.HomeTeam, r.AwayTeam, r.FTHG, r.HS, r.B365A) == ("01/08/25", "Besançon", "Köln", 1, 12, 3.4)


def test_squad_tree(spark, tmp_path):
    club = "Köln"
    folder = write(tmp_path, {f"squads/L1/{club}/player_data.csv": ("utf-8", "G-PK,Player,Goals Scored,G+A\n4,Ann,7,9\n4,Ann,7,9\n"),
                              "squads/L1/Empty/notes.csv": ("utf-8", "Player\nnobody\n")})
    rows = imports.import_squad_tree(spark, folder).orderBy("line_no").collect()
    assert [(r.source_file, r.line_no, r.league, r.team, r.Player, r.Goals_Scored, r.G_A, r.G_PK, r.Gls) for r in rows] == [
        (f"squads/L1/{club}/player_data.csv", n, "L1", "Köln", "Ann", 7, 9, 4, None) for n in (2, 3)]


def test_a_lines_columns_are_looked_up_once(spark):
    lines = spark.createDataFrame([("a.csv", 2, ["n", "b"], ["7", ""])], "source_file string, line_no int, header array<string>, fields array<string>")
    rows = typed_columns(lines, "a string, b string, n int, x double")
    assert rows.collect() == [("a.csv", 2, None, None, 7, None)]
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("array_position") == 1


def test_lines_are_sorted_once(spark, tmp_path):
    rows = read_lines(spark, write(tmp_path, MATCHES))
    plan = rows._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Window") >= 3
    assert rows._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].count("Sort [") == 1

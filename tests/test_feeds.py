from collections import Counter, defaultdict

import pytest

from tessera.plans import feeds
from tests.conftest import assert_same, dataset, duck
from tests.plain_drop_reading import classify_files


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_file_summary_matches_line_by_line_reading(spark, folder):
    base = dataset(folder)
    rows = duck(base).execute("SELECT file_name, line_no, line FROM feed_lines").fetchall()
    counts = Counter((f, s) for f, _, s, _ in classify_files(rows))
    got = {r["file_name"]: r for r in feeds.feed_file_summary(spark, base).collect()}
    files = {f for f, _, _ in rows}
    assert set(got) == files
    for f in files:
        r = got[f]
        assert (r["n_blank"], r["n_good"], r["n_bad"]) == (counts[(f, "blank")], counts[(f, "good")], counts[(f, "bad")]), f
        assert r["n_lines"] == 1 + r["n_blank"] + r["n_good"] + r["n_bad"]
        assert r["kind"] == ("catalogue" if f.startswith("drops/catalogue/") else "ratings")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_resent_files_matches_sql(spark, folder):
    base = dataset(folder)
    assert_same(feeds.resent_files(spark, base), duck(base), feeds.RESENT_FILES_SQL)


def test_quoted_csv_fields_and_bad_lines(spark):
    # Made-up drop lines covering quoting, ragged rows, dirty numbers and blank lines.
    header = "\ufeffID,Name,Age,Photo,Nationality,Overall,Club,Value\r"
    lines = [
        '1,"A, B",20,p,X,70,"C ""Q"" FC",€1M\r',
        '2,B,,p,X,,,',
        '3,C,12x,p,X,70,Club,€1K',
        '4,D,20,p,X,70,"Cut in half',
        '5,E,20,p,X,70,Club',
        '\r',
        '-6, F ,+21,p,X,70,Club,€0,extra',
    ]
    rows = [("drops/ratings/f.csv", i + 2, l, header) for i, l in enumerate(lines)]
    df = spark.createDataFrame(rows, "source_file string, line_no long, line string, header string")
    from tessera.sources import drops
    got = {r["line_no"]: r for r in drops.classify(df, drops.RATINGS).collect()}
    assert [got[i]["status"] for i in range(2, 9)] == ["good", "good", "bad", "bad", "bad", "blank", "bad"]
    assert got[2]["name"] == "A, B" and got[2]["club"] == 'C "Q" FC' and got[2]["value"] == "€1M"
    assert got[3]["age"] is None and got[3]["club"] is None and got[3]["value"] is None


def test_line_numbers_survive_files_split_across_tasks(spark, scratch):
    import os
    from tessera.sources import drops
    # Made-up drop files, long enough to be cut into many blocks below.
    texts = {
        "drops/catalogue/d1/a.csv": "\n".join(f"row {i}" + ("\r" if i % 4 == 0 else "") for i in range(1, 301)),
        "drops/catalogue/d2/b.csv": "head\n\nx\n",
    }
    for name, text in texts.items():
        path = os.path.join(scratch, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "97")
    try:
        rows = drops.read_drop_files(spark, scratch, "catalogue").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    got = {(r["source_file"], r["line_no"]): (r["line"], r["header"]) for r in rows}
    want = {}
    for name, text in texts.items():
        lines = text.split("\n")
        if text.endswith("\n"):
            lines = lines[:-1]
        for i, line in enumerate(lines, 1):
            want[(name, i)] = (line, lines[0])
    assert got == want


def test_quotes_and_carriage_returns_are_read_by_the_letter(spark):
    # Made-up drop lines: a stray quote, 40,000 doubled quotes, and two carriage returns.
    from tessera.sources import drops
    header = "ID,Name,Age,Photo,Nationality,Overall,Club,Value"
    lines = ['1,Jo "Ace" Doe,20,p,X,70,C,v', '2,"' + '""' * 40_000 + '",20,p,X,70,C,v', "3,N,20,p,X,70,C,v\r\r", "\r\r", "\r"]
    df = spark.createDataFrame([("f", i, l, header) for i, l in enumerate(lines)],
                               "source_file string, line_no long, line string, header string")
    got = sorted(drops.classify(df, drops.RATINGS).collect(), key=lambda r: r["line_no"])
    assert [r["status"] for r in got] == ["good", "good", "good", "bad", "blank"]
    assert [got[0]["name"], got[1]["name"], got[2]["value"]] == ['Jo "Ace" Doe', '"' * 40_000, "v\r"]


def test_lines_keep_their_numbers_when_the_cluster_changes_size(spark, scratch):
    from tessera.sources import drops
    # Made-up lines, cut into blocks whose size depends on the parallelism at the time of the scan.
    with open(f"{scratch}/a.csv", "w") as file:
        file.writelines(f"line {i}\n" for i in range(1, 20_001))
    setting = "spark.sql.leafNodeDefaultParallelism"
    spark.conf.set(setting, "3")
    try:
        numbered = drops.number_lines(drops.text_lines(spark, scratch).select("value", "_metadata"), scratch)
        spark.conf.set(setting, "7")
        got = {r["line_no"]: r["line"] for r in numbered.collect()}
    finally:
        spark.conf.unset(setting)
    assert got == {i: f"line {i}" for i in range(1, 20_001)}


def null_lowest(values):
    return tuple((v is not None, v) for v in values)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drop_files_applied_to_the_catalogue_match_a_plain_merge(spark, folder, scratch):
    base, con = dataset(folder), duck(dataset(folder))
    columns = ["code", "product_name", "brands", "caffeine_100g", "created_t", "energy_100g", "nutrition_grade"]
    copies = {r[0] for r in con.execute(feeds.RESENT_FILES_SQL).fetchall()}
    arrived = dict(con.execute("SELECT file_name, floor(epoch(max(received_at)))::BIGINT FROM feed_lines GROUP BY 1").fetchall())
    lines = con.execute("SELECT file_name, line_no, line FROM feed_lines WHERE file_name LIKE 'drops/catalogue/%'").fetchall()
    candidates = defaultdict(list)
    for *row, t in con.execute(f"SELECT {', '.join(columns)}, last_modified_t FROM products").fetchall():
        candidates[row[0]].append((t, 0, null_lowest(row), (*row, t, "catalogue")))
    bad = 0
    for file, n, status, typed in classify_files([r for r in lines if r[0] not in copies]):
        bad += status == "bad"
        if status == "good" and typed["code"] is not None:
            row = [typed[c] for c in columns]
            candidates[row[0]].append((arrived[file], 1, (file.encode(), n), (*row, arrived[file], "drop")))
    want = {max(found, key=lambda c: c[:3])[3] for found in candidates.values()}
    for _ in range(2):  # applying the files again changes nothing
        got = feeds.catalogue_drop_apply(spark, base, f"{scratch}/table", f"{scratch}/quarantine").collect()
        assert len(got) == len(want) and set(map(tuple, got)) == want
    assert spark.read.parquet(f"{scratch}/quarantine").count() == bad


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delivered_ratings_meet_the_rating_published_at_their_time(spark, folder):
    base, con = dataset(folder), duck(dataset(folder))
    published = defaultdict(list)
    for player, *row in con.execute("SELECT player_id, updated_at, edition, overall FROM players").fetchall():
        published[player].append(row)
    arrived = dict(con.execute("SELECT file_name, max(received_at) FROM feed_lines GROUP BY 1").fetchall())
    lines = con.execute("SELECT file_name, line_no, line FROM feed_lines WHERE file_name LIKE 'drops/ratings/%'").fetchall()
    want = Counter()
    for file, n, status, typed in classify_files(lines):
        if status != "good" or typed["player_id"] is None:
            continue
        known = published[typed["player_id"]]
        before = [r for r in known if r[0] <= arrived[file]]
        _, edition, overall = max(before, key=null_lowest) if before else (None, None, None)
        name = "unknown" if not known else "early" if not before else "same" if overall == typed["overall"] else "changed"
        want[file, n, typed["player_id"], typed["overall"], edition, overall, name] += 1
    assert Counter(map(tuple, feeds.ratings_drop_reconcile(spark, base).collect())) == want

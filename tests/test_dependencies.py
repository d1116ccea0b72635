"""Dependencies between columns against a plain search over small made-up rows."""

import random
from itertools import combinations

from rosterstar.operators.dependencies import find_dependencies


def plain_dependencies(rows, columns, most_conflicts):
    found = {}
    for size in (1, 2):
        for chosen in combinations(range(len(columns)), size):
            if size == 2 and any(((a,), b) in found for a, b in (chosen, chosen[::-1])):
                continue
            for d in set(range(len(columns))) - set(chosen):
                if any(((part,), d) in found for part in chosen if size == 2):
                    continue
                seen = {}
                for row in rows:
                    seen.setdefault(tuple(row[c] for c in chosen), []).append(row[d])
                repeated = [v for v in seen.values() if len(v) > 1]
                conflicts = sum(len(set(v)) > 1 for v in repeated)
                if conflicts <= most_conflicts * len(repeated):
                    found[chosen, d] = len(repeated), conflicts
    return sorted((tuple(columns[c] for c in s), columns[d], *n) for (s, d), n in found.items())


def test_equals_a_plain_search(spark):
    pick = random.Random(5)
    columns = ["post", "grade", "town", "bonus", "remark.text"]
    rows = []
    for _ in range(400):
        post, town = pick.randrange(12), pick.choice(["A", "B", None])
        rows.append((post, post // 3, town, f"{post // 3}-{town}", pick.choice([None, "x", "y"])))
    rows[7] = (rows[7][0], 99, *rows[7][2:])
    df = spark.createDataFrame(rows, "post int, grade int, town string, bonus string, `remark.text` string")
    for share in (0.0, 0.1):
        found = sorted((tuple(r.determinant), r.dependent, r.repeated_values, r.conflicting_values) for r in find_dependencies(df, 2, share).collect())
        assert found == plain_dependencies(rows, columns, share)
    assert (("post",), "grade", 12, 1) in found


def test_a_column_without_repeats_determines_all(spark):
    found = find_dependencies(spark.createDataFrame([(1, "x"), (2, "x"), (3, None)], "id int, kind string"), 2, 0.0)
    assert [(r.determinant, r.dependent, r.repeated_values) for r in found.collect()] == [(["id"], "kind", 0)]


def test_an_empty_table_has_none(spark):
    assert find_dependencies(spark.createDataFrame([], "a int, b string")).count() == 0


def test_leaves_no_shuffle_files_behind(spark):
    kept = lambda: {f.getName() for f in _files(spark) if f.getName().startswith("shuffle_")}
    rows = spark.range(2000).selectExpr("id % 7 a", "id % 11 b", "id % 13 c", "id % 500 d").repartition(3)
    before = kept()
    found = find_dependencies(rows).collect()
    assert {tuple(r.determinant) for r in found} == {("a", "d"), ("b", "d"), ("c", "d")}
    assert kept() <= before


def _files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return [files.apply(i) for i in range(files.size())]

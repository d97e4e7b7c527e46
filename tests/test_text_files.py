import os

from tidewater.sources.text_files import number_lines, scan_delimited_catalog, scan_dictionary, scan_text_lines


def test_number_lines_matches_zip_with_index(spark, scratch):
    path = os.path.join(scratch, "lines.txt")
    with open(path, "w") as f:
        for i in range(5000):
            f.write(f"line {i} " + "x" * (i % 37) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = {r.id: r.value for r in number_lines(spark, path).collect()}
        assert scan_text_lines(spark, path).rdd.getNumPartitions() > 10
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = {i: v for v, i in spark.sparkContext.textFile(path).zipWithIndex().collect()}
    assert got == want


def test_number_lines_several_files(spark, scratch):
    folder = os.path.join(scratch, "many")
    os.makedirs(folder)
    for part in range(3):
        with open(os.path.join(folder, f"part-{part}.txt"), "w") as f:
            f.write("".join(f"{part}-{i}\n" for i in range(4)))
    got = sorted((r.id, r.value) for r in number_lines(spark, folder).collect())
    assert got == [(p * 4 + i, f"{p}-{i}") for p in range(3) for i in range(4)]


def test_delimited_catalog_and_dictionary(spark, scratch):
    songs = os.path.join(scratch, "songs.txt")
    with open(songs, "w") as f:
        f.write('0\tTin Lanterns\tThe "Quiet" Ones\n1\tHalf\\Full\tKestrel\n')
    rows = scan_delimited_catalog(spark, songs).collect()
    assert [(r.song_id, r.title, r.artist, r.tags) for r in rows] == [
        (0, "Tin Lanterns", 'The "Quiet" Ones', []), (1, "Half\\Full", "Kestrel", [])]
    dictionary = os.path.join(scratch, "tags.txt")
    with open(dictionary, "w") as f:
        f.write("0, rock\n1, pop \n# comment\nx, bad\n0, metal\n2,folk\n")
    got = {r.tag_id: r.name for r in scan_dictionary(spark, dictionary).collect()}
    assert got == {0: "metal", 1: "pop", 2: "folk"}


def test_part_files_are_numbered_in_their_order(spark, tmp_path):
    for part in (99999, 100000, 2):
        (tmp_path / f"part-{part:05d}-x.txt").write_text(f"{part}\n")
    got = number_lines(spark, str(tmp_path)).orderBy("id").collect()
    assert [tuple(r) for r in got] == [(0, "2"), (1, "99999"), (2, "100000")]

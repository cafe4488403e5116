"""Web archives written, found by address and read back, on pages made up for the test."""

from clickfeatures.llm import warc


def test_archive_round_trip(spark, tmp_path):
    pages = [(i, f"http://a{i % 5}.example.org/{i % 7}", f"<p>{i % 4}</p>" if i % 9 else None) for i in range(40)]
    table = spark.createDataFrame([*pages, (99, None, "é")], "page_id long, url string, html string").repartition(3)
    folder = str(tmp_path / "archive")
    index = warc.write_index(warc.write_archive(table, folder), folder, block_lines=3)
    found = {int(r.page): r for r in warc.read_records(warc.lookup(index, table.select("url"))).collect()}
    assert found.keys() == {i for i, _, _ in pages} | {99}
    assert found[99].payload_bytes == 2 and found[99].record_type == "response"
    for i, _, html in pages:
        last = max(j for j, _, other in pages if other == html)
        row = found[i]
        assert (row.record_type, row.refers_to) == (("response", None) if i == last else ("revisit", str(last)))
        assert row.payload_bytes == len(html or "") and row.payload_digest == found[last].payload_digest
    # Made up: an id that two pages share, one of which has a later copy.
    shared = spark.createDataFrame([(5, "a", "A"), (5, "b", "B"), (7, "c", "A"), (8, "d", "C")], "page_id long, url string, html string")
    folder = str(tmp_path / "shared")
    small = warc.write_index(warc.write_archive(shared, folder), folder)
    rows = warc.read_records(warc.lookup(small, shared.select("url"))).collect()
    assert sorted((r.page, r.record_type, r.refers_to) for r in rows) == [
        ("5", "response", None), ("5", "revisit", "7"), ("7", "response", None), ("8", "response", None),
    ]
    some = spark.createDataFrame([(pages[3][1],), ("http://nowhere.example.org/",)], "url string")
    assert {int(r.page) for r in warc.lookup(index, some).collect()} == {i for i, url, _ in pages if url == pages[3][1]}

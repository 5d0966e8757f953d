"""Tests for decoding a PDF archive, using fake PDFs that contain JSON and a JSON decoder."""

import json

import pytest

from gurney.sources import pdf
from gurney.streaming.ingest import decode_reports
from tests.building import facility_page, make_first_page, make_report_line
from tests.comparing import rows_of


def test_decodes_new_files_and_quarantines_unreadable_files(spark, store, tmp_path):
    def decode_archive():
        files_df = pdf.stream_archive(spark, str(tmp_path / "archive"))
        decode_reports(files_df, store, json.loads)
        unreadable = rows_of(store.read("unreadable_reports"), "report_id")
        return [path.rpartition("/")[2] for (path,) in unreadable]

    pages = [
        make_first_page("a")[2:],
        facility_page("a", 2, make_report_line("Clinique", {2: None}))[2:],
        (None, []),
    ]
    week_dir = tmp_path / "archive" / "week"
    week_dir.mkdir(parents=True)
    contents = {
        "a.pdf": json.dumps(pages),
        "cut.PDF": "[[",
        "blank.pdf": "[]",
        "notes.txt": "x",
    }
    for filename, content in contents.items():
        (week_dir / filename).write_text(content)

    assert decode_archive() == ["blank.pdf", "cut.PDF"]
    actual = rows_of(store.read("report_pages"), "page_no", "page_text", "tables")
    assert actual == [(page_no, *page) for page_no, page in enumerate(pages, start=1)]

    (week_dir / "b.pdf").write_text(json.dumps(pages[:1]))
    assert decode_archive() == ["blank.pdf", "cut.PDF"]
    assert store.read("report_pages").count() == 4


def test_missing_decoder_raises_instead_of_quarantining_files(spark, store, tmp_path):
    def raise_missing_decoder(content):
        raise ModuleNotFoundError("no decoder here")

    (tmp_path / "a.pdf").write_text("x")
    with pytest.raises(Exception, match="no decoder here"):
        decode_reports(
            pdf.stream_archive(spark, str(tmp_path)), store, raise_missing_decoder
        )

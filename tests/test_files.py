"""Reading delivered files. The files are built by hand here, some deliberately damaged."""

import struct
from zipfile import ZipFile

import pytest

from sproutline.plans.exchange import files, raw_files
from sproutline.session import changed_settings
from sproutline.sources.binary_files import decode_files, list_files
from sproutline.sources.keyed_table import KeyedTable
from sproutline.sources.services import Service
from sproutline.sources.survey_sheet import read_sheet
from sproutline.sources.tables import SURVEY_TEXT_COLUMNS, SchemaError, Tables
from tests.brute_force import make_square
from tests.support import Stopped, make_feed_records, collect_sorted_rows, write_tables

SPREADSHEET_NAMESPACES = (
    'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" xmlns:r="urn:r"'
)


def write_zip(path, members):
    path.parent.mkdir(exist_ok=True)
    with ZipFile(path, "w") as archive:
        for name, content in members.items():
            archive.writestr(name, content)


def write_workbook(path, rows_xml):
    relationships = (
        ("z", "worksheet", "/xl/z.xml"),
        ("a", "worksheet", "tabs/a.xml"),
        ("s", "sharedStrings", "s.xml"),
    )
    write_zip(
        path,
        {
            "xl/workbook.xml": (
                f'<workbook {SPREADSHEET_NAMESPACES}><sheets><sheet r:id="z"/><sheet r:id="a"/></sheets>'
                "</workbook>"
            ),
            "xl/_rels/workbook.xml.rels": "<Relationships>{}</Relationships>".format(
                "".join(
                    '<Relationship Id="{}" Type="urn:x/{}" Target="{}"/>'.format(
                        *relationship
                    )
                    for relationship in relationships
                )
            ),
            "xl/s.xml": (
                f"<sst {SPREADSHEET_NAMESPACES}><si><t> Café_x000D_\n_x005F_x0041_</t></si>"
                "<si><r><t>rich </t></r><r><t>text</t></r><rPh><t>hint</t></rPh></si></sst>"
            ),
            "xl/z.xml": f"<worksheet {SPREADSHEET_NAMESPACES}><sheetData/></worksheet>",
            "xl/tabs/a.xml": f"<worksheet {SPREADSHEET_NAMESPACES}><sheetData>{rows_xml}</sheetData></worksheet>",
        },
    )


def test_decodes_workbooks_and_quarantines_entire_corrupt_files(spark, tmp_path):
    write_workbook(
        tmp_path / "in" / "May 2016.xlsx",
        '<row r="3"><c r="A3" t="s"><v>0</v></c><c r="AB3" t="s"><v>1</v></c><c><v>12.0</v></c>'
        '</row><row><c t="inlineStr"><is><t>007</t></is></c><c/>'
        '<c><f>1/4</f><v>0.25</v></c><c t="b"><v>1</v></c></row>',
    )
    write_workbook(
        tmp_path / "in" / "late-fault.xlsx",
        "<row><c><v>1</v></c></row>" * 5_000 + "<row><c",
    )
    (tmp_path / "in" / "error-page.xlsx").write_text("<html>Not found</html>")
    files.import_workbooks(spark, str(tmp_path / "in"), str(tmp_path))
    assert collect_sorted_rows(Tables(spark, str(tmp_path))["report_cells"]) == [
        ("May 2016.xlsx", 1, *cell)
        for cell in [
            (2, 0, " Café\r\n_x0041_"),
            (2, 27, "rich text"),
            (2, 28, "12"),
            (3, 0, "007"),
            (3, 2, "0.25"),
            (3, 3, "TRUE"),
        ]
    ]
    quarantined = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/quarantine/report_cells"), "path"
    )
    assert [path.rsplit("/", 1)[1] for (path,) in quarantined] == [
        "error-page.xlsx",
        "late-fault.xlsx",
    ]


def test_linked_workbooks_are_fetched_and_decoded(spark, tmp_path):
    write_workbook(tmp_path / "served.xlsx", "<row><c><v>7</v></c></row>")
    content = (tmp_path / "served.xlsx").read_bytes()
    page = ("report_index", "https://site.invalid/", '<a href="files/May-2016.xlsx">')
    service = Service(requests_per_minute=6e6, send=lambda request: (200, content))
    cells_df = files.fetch_workbooks(
        spark,
        write_tables(tmp_path / "in", feed_records=make_feed_records(page)),
        service,
    )
    assert collect_sorted_rows(cells_df, "file_name", "cell_text") == [
        ("May-2016.xlsx", "7")
    ]


def build_shapefile_members(shapes, attributes):
    shp = struct.pack(">i96x", 9994)
    for rings in shapes:
        body = struct.pack("<i", 0)
        if rings:
            coordinates = [
                vertex[axis] for ring in rings for vertex in ring for axis in "xy"
            ]
            ring_offsets = range(0, 5 * len(rings), 5)
            body = struct.pack(
                f"<i32x2i{len(rings)}i{len(coordinates)}d",
                5,
                len(rings),
                5 * len(rings),
                *ring_offsets,
                *coordinates,
            )
        shp += struct.pack(">2i", 1, len(body) // 2) + body
    dbf = struct.pack("<4xIHH20x", len(attributes), 97, 17)
    fields = b"".join(
        struct.pack("<11sc4xB15x", name, b"C", 8) for name in (b"GEOID20", b"NAME")
    )
    records = "".join(
        f"{deletion_flag}{geo_id:8}{name:8}"
        for deletion_flag, geo_id, name in attributes
    )
    dbf += fields + b"\r" + records.encode("latin-1")
    return {"layer.SHP": shp, "layer.dbf": dbf, "layer.cpg": "ISO-8859-1"}


def test_shapefile_rings_are_grouped_by_winding_order(spark, tmp_path):
    outer = make_square(0, 0, 4)[::-1]
    hole = make_square(1, 1, 1)
    island = make_square(9, 9, 1)[::-1]
    members = build_shapefile_members(
        [[outer, hole, island], [island], None],
        [
            (" ", "007", "Café"),
            ("*", "008", "Gone"),
            (" ", "009", ""),
        ],
    )
    write_zip(tmp_path / "in" / "tl_2020_09_cousub.zip", members)
    write_zip(
        tmp_path / "in" / "tl_2020_09_sldu.zip",
        members | {"layer.SHP": members["layer.SHP"][:-40]},
    )
    files.import_shapefiles(spark, str(tmp_path / "in"), str(tmp_path))
    tables = Tables(spark, str(tmp_path))
    tables.check_schemas(["boundaries"])
    actual = [
        row.asDict(recursive=True)
        for row in tables["boundaries"].orderBy("geo_id").collect()
    ]
    columns = ("geo_id", "geo_level", "geo_name", "polygons")
    assert [tuple(map(row.get, columns)) for row in actual] == [
        ("007", "county subdivision", "Café", [[outer, hole], [island]]),
        ("009", "county subdivision", None, None),
    ]
    assert spark.read.parquet(f"{tmp_path}/quarantine/boundaries").count() == 1


def test_sheet_columns_are_matched_by_normalised_header(spark, tmp_path):
    values = dict.fromkeys(
        [f"({name}) " for name in SURVEY_TEXT_COLUMNS if name != "site_name"], ""
    )
    values |= {
        "Notes. More": "x",
        '"SITE\n(name)"': '" A ""b""\tc\nd "',
        "row_id": "4",
        "(site_zip) ": "06001",
    }
    (tmp_path / "sheet.tsv").write_bytes(
        ("\t".join(values) + "\r\n" + "\t".join(values.values()) + "\r\n").encode()
    )
    sheet_df = read_sheet(spark, str(tmp_path / "sheet.tsv"))
    assert sheet_df.columns == ["row_id", *SURVEY_TEXT_COLUMNS]
    assert collect_sorted_rows(sheet_df, "row_id", "site_name", "site_zip", "race") == [
        (4, ' A "b"\tc\nd ', "06001", None)
    ]

    (tmp_path / "short.tsv").write_text("row_id\trace\n1\tx\n")
    with pytest.raises(SchemaError, match="site_name"):
        files.import_survey(spark, str(tmp_path / "short.tsv"))


def test_survey_import_handles_different_line_endings_per_file(spark, tmp_path):
    (tmp_path / "in").mkdir()
    header = "\t".join(["row_id", *SURVEY_TEXT_COLUMNS])
    for file_index, (name, line_ending) in enumerate(
        {"a [1].tsv": "\r\n", "b.tsv": "\n"}.items()
    ):
        rows = [
            f"{2 * file_index + n}" + "\t" * len(SURVEY_TEXT_COLUMNS) + "v" * n
            for n in range(2)
        ]
        (tmp_path / "in" / name).write_bytes(
            line_ending.join([header, *rows, ""]).encode()
        )
    survey_df = files.import_survey(spark, str(tmp_path / "in"))
    assert collect_sorted_rows(survey_df, "row_id", "total_spaces") == [
        (0, None),
        (1, "v"),
        (2, None),
        (3, "v"),
    ]


def test_reads_hidden_workbooks_and_quarantines_empty_files(spark, tmp_path):
    for name in ("a.xlsx", "_b.xlsx", ".old/c.xlsx"):
        write_workbook(tmp_path / "in" / name, "<row><c><v>7</v></c></row>")
    for name in ("empty.xlsx", "_SUCCESS"):
        (tmp_path / "in" / name).touch()
    cells_df = files.import_workbooks(spark, str(tmp_path / "in"), str(tmp_path))
    assert collect_sorted_rows(cells_df, "file_name") == [
        ("_b.xlsx",),
        ("a.xlsx",),
        ("c.xlsx",),
    ]
    (quarantined,) = spark.read.parquet(f"{tmp_path}/quarantine/report_cells").collect()
    assert quarantined.path.endswith("/empty.xlsx")


def test_failed_download_is_quarantined(spark, tmp_path):
    page = ("report_index", "https://site.invalid/", '<a href="files/gone.xlsx">')
    service = Service(requests_per_minute=6e6, send=lambda request: (404, b""))
    data_dir = write_tables(tmp_path / "in", feed_records=make_feed_records(page))
    assert files.fetch_workbooks(spark, data_dir, service, str(tmp_path)).isEmpty()
    assert spark.read.parquet(f"{tmp_path}/quarantine/new_report_cells").count() == 1


def write_files(data_dir, contents):
    for name, content in contents.items():
        (data_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (data_dir / name).write_bytes(content)
    return str(data_dir)


def test_raw_file_ingestion_preserves_exact_text(spark, tmp_path):
    input_files = {
        "supply_report/key=0%2F9.csv": b'city,n\r\n"Ash,\r\n""A""",1\r\n5" Oak,\r\n5" Oak,',
        "smi_guideline/2020.csv": b"size\n2,1,3\n",
        "single_fields/_hand.txt": b"# note\r\n\ra: B\n",
        "address_cache/all.json": b' {"caf\\u00e9 " : {"x":  1.50}, "none":null}\n',
        "address_cache/cut.json": b'{"a": 1, "b": ',
        "single_fields/latin.txt": b"caf\xe9",
        "notes.txt": b"stray",
    }
    data_dir = write_files(tmp_path / "in", input_files)
    ingested_df = raw_files.land_raw_files(spark, data_dir, str(tmp_path))
    assert collect_sorted_rows(ingested_df) == [
        ("address_cache", "café ", None, '{"x":  1.50}'),
        ("address_cache", "none", None, "null"),
        ("single_fields", None, 1, "# note"),
        ("single_fields", None, 2, ""),
        ("single_fields", None, 3, "a: B"),
        ("smi_guideline", None, 1, "2,1,3"),
        ("supply_report", "0/9", 1, '"Ash,\r\n""A""",1'),
        ("supply_report", "0/9", 2, '5" Oak,'),
        ("supply_report", "0/9", 3, '5" Oak,'),
    ]
    tables = Tables(spark, str(tmp_path))
    tables.check_schemas(["feed_records"])
    columns = ("feed", "record_key", "payload")
    assert collect_sorted_rows(tables["feed_records"], *columns) == collect_sorted_rows(
        ingested_df, *columns
    )
    quarantined = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/quarantine/raw_files"), "path"
    )
    names = [path.rsplit("/", 1)[1] for (path,) in quarantined]
    assert names == ["cut.json", "notes.txt", "latin.txt"]


def test_ingests_each_file_version_exactly_once_in_order_after_interruption(
    spark, tmp_path, monkeypatch
):
    data_dir = write_files(tmp_path / "in", {"single_fields/f": b"b\na\n"})
    original_upsert = KeyedTable.upsert

    def fail_after_upsert(*args):
        original_upsert(*args)
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(KeyedTable, "upsert", fail_after_upsert)
        raw_files.land_raw_files(spark, data_dir, str(tmp_path))
    for content in (b"b\na\n", b"b\na\n", b"c"):
        write_files(tmp_path / "in", {"single_fields/f": content})
        raw_files.land_raw_files(spark, data_dir, str(tmp_path))
    stored_df = Tables(spark, str(tmp_path))["feed_records"]
    assert collect_sorted_rows(stored_df, "record_id", "payload") == [
        (1, "b"),
        (2, "a"),
        (3, "c"),
    ]


def test_one_task_decodes_many_small_files(spark, tmp_path):
    for number in range(100):
        (tmp_path / f"{number}.txt").write_text(str(number))
    with changed_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        file_listing = list_files(spark, str(tmp_path))
        decoded = decode_files(
            file_listing, lambda content: [{"number": int(content)}], "number int"
        )
    assert collect_sorted_rows(decoded.rows, "number") == [
        (number,) for number in range(100)
    ]
    assert len(decoded.rows.inputFiles()) == 1

"""Tests for the plant register, from XML/CSV input to the grid. Malformed records are synthetic."""

import random
from xml.etree import ElementTree

import numpy as np
import pytest

from lullcast import schemas
from lullcast.register import queries
from lullcast.register.grid import build_grid, capacity_by_nearest_cell, load_grids
from lullcast.register.load import CurrentUnitsTable, load_units
from lullcast.register.sampling import select_sampling_points
from lullcast.register.units import postcode_centroids
from lullcast.session import temporary_settings
from lullcast.sources.csv_files import read_grid, read_postcodes
from lullcast.sources.register_files import read_records, scan_export
from lullcast.sources.register_xml import parse_records
from tests.samples import at, make_dataframe, unit_xml
from tests.support import (
    assert_rows,
    read_parquet_bytes,
    data_folder,
    collect_sorted_rows,
)

WIND_FILE = "EinheitenWind.xml"
SOLAR_FILE = "EinheitenSolar_10.xml"
SMALL_SPLIT_CONFIG = {"spark.sql.files.maxPartitionBytes": "333"}


@pytest.fixture
def centroids(spark):
    lines = [(1, "01067", 1.0, 1.0), (2, "1067", 51.0, 13.7), (3, "22222", None, 9.0)]
    return postcode_centroids(
        make_dataframe(spark, schemas.POSTCODE_LINES_SCHEMA, lines)
    )


def units(spark, *rows):
    schema = "technology string, latitude double, longitude double, capacity_mw double"
    return make_dataframe(spark, schema, rows)


def test_parsed_fields_match_elementtree(spark):
    templates = [
        *(
            "<R/>",
            "<R></R>",
            "<R><F/><F>2</F></R>",
            "<R><F> 01\r\n</F></R>",
            "<R><f>1</f></R>",
        ),
        *(
            "<R><X><F>1</F></X></R>",
            '<R a="1"><F b="2">3</F></R >',
            "<R><R/><F>1</F></R>",
        ),
        *("<R><f>1</f><F>2</F></R>", "<R><f>1</F></R>"),
        "<R><F>ä&amp;&#65;<![CDATA[</R>]]><!-- note -->z</F></R>",
        '<?xml version="1.0"?>\n<!-- note --><R><F>1</F></R>\n<!-- note -->',
        *("", "text", "<R><F>1</F>", "<R><F>1</X></R>", "<R><F>1</F><X>a & b</X></R>"),
        *("<R></R>text", "<R></R><R></R>", "<R/><R></R>", "<R></R></R>", "text<R></R>"),
    ]
    tag_names = {"R": "EinheitWind", "F": "Postleitzahl", "f": "postleitzahl"}
    xml_texts = [template.translate(str.maketrans(tag_names)) for template in templates]

    def build_expected_row(xml_text):
        try:
            return (
                xml_text,
                "wind",
                ElementTree.fromstring(xml_text).findtext("Postleitzahl"),
            )
        except ElementTree.ParseError:
            return xml_text, None, None

    parsed_df = parse_records(
        make_dataframe(spark, "xml_text string", zip([*xml_texts, None]))
    ).selectExpr("xml_text", "technology", "if(well_formed, plz_text, null) as plz")
    assert_rows(
        parsed_df,
        "xml_text technology plz",
        [*map(build_expected_row, xml_texts), (None, None, None)],
    )


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig", "utf-16", "utf-16-be"])
def test_records_are_read_exactly_once_across_file_splits(spark, tmp_path, encoding):
    records = [unit_xml(plz=f" 0{number}ü&#13;") for number in range(25)]
    records[5:5] = [
        unit_xml("EinheitWind"),
        "<EinheitSolar/>",
        f"<!-- {unit_xml(plz='old')}{unit_xml(plz='older')} -->",
        unit_xml(
            plz="<![CDATA[</EinheitSolar><EinheitSolar>]]><!-- </EinheitSolar> -->&lt;"
        ),
        "<EinheitSolar><postleitzahl>1</postleitzahl><Postleitzahl>2</Postleitzahl>"
        "</EinheitSolar >",
    ]
    xml_text = "<?xml version='1.0'?><All>" + "\n".join(records) + "</All>"
    for name in (SOLAR_FILE, "EinheitenSolar_2.xml", "EinheitenSolar_old.xml"):
        (tmp_path / name).write_text(xml_text, encoding=encoding)
    solar_units = ElementTree.fromstring(xml_text).iter("EinheitSolar")
    postcodes = [unit.findtext("Postleitzahl") for unit in solar_units]
    expected = [
        (name, code)
        for name in (SOLAR_FILE, "EinheitenSolar_2.xml")
        for code in postcodes
    ]
    with temporary_settings(spark, SMALL_SPLIT_CONFIG):
        assert_rows(scan_export(spark, str(tmp_path)), "file_name plz_text", expected)
        assert (
            read_records(spark, str(tmp_path)).select("record_id").distinct().count()
            == 2 * 28
        )


def test_scan_matches_spark_xml_source(spark, tmp_path):
    edge_cases = [
        "<!-- a note -->",
        unit_xml("EinheitWind"),
        unit_xml(plz="a &amp; <![CDATA[<b>]]>"),
    ]
    records = [
        *(unit_xml(plz=code) for code in (" 01 ", "", None, "Köln")),
        *edge_cases,
    ]
    file = tmp_path / SOLAR_FILE
    file.write_text(f"<All>{''.join(records)}</All>", encoding="utf-8")
    reader = spark.read.options(rowTag="EinheitSolar", ignoreSurroundingSpaces=False)
    expected = collect_sorted_rows(
        reader.schema("Postleitzahl string").format("xml").load(str(file))
    )
    assert_rows(scan_export(spark, str(tmp_path)), "plz_text", expected)


def test_scan_rejects_truncated_file_and_accepts_empty_export(spark, tmp_path):
    (tmp_path / WIND_FILE).write_text("<?xml version='1.0'?><All />")
    assert scan_export(spark, str(tmp_path)).isEmpty()
    (tmp_path / SOLAR_FILE).write_text("<All>" + unit_xml() * 99, encoding="utf-16")
    with pytest.raises(Exception, match="not a complete"):
        scan_export(spark, str(tmp_path)).count()


def test_load_filters_geocodes_and_counts_units(spark, centroids, tmp_path):
    solar_records = [
        unit_xml(kw="5", plz=" 1067\n"),
        unit_xml(kw=" 10 ", lat="50.0", plz="01067"),
        unit_xml(kw="0", lat="50", lon="8", plz="01067"),
        *(unit_xml(plz=code) for code in ("99999", "22222", None)),
        *(unit_xml(status=status, kw="") for status in ("37", " 35", None)),
        unit_xml(kw="", lat="5N"),
        unit_xml(kw="1,5", lat="50", lon="8"),
        unit_xml(lat="5N", plz="01067"),
        unit_xml("EinheitWind"),
        None,
    ]
    rows = [(SOLAR_FILE, xml_text) for xml_text in solar_records] + [
        (WIND_FILE, unit_xml("EinheitWind", kw="2000", lat="54.1", lon="9.2")),
        ("EinheitenSolar_2.xml", "<EinheitSolar>"),
        ("EinheitenBiomasse.xml", unit_xml(lat="50", lon="8")),
    ]
    records_df = make_dataframe(
        spark,
        schemas.REGISTER_RECORDS_SCHEMA,
        [(n, 7, *row) for n, row in enumerate(rows)],
    )
    load_units(records_df.limit(1), centroids, str(tmp_path))
    result = load_units(records_df, centroids, str(tmp_path))

    assert result.units_written == 4
    assert_rows(
        result.units,
        "record_id technology latitude longitude capacity_mw location_source",
        [
            (0, "solar", 51.0, 13.7, 0.005, "plz_centroid"),
            (1, "solar", 51.0, 13.7, 0.01, "plz_centroid"),
            (2, "solar", 50.0, 8.0, 0.0, "exact"),
            (14, "wind", 54.1, 9.2, 2.0, "exact"),
        ],
    )
    assert collect_sorted_rows(result.files) == [
        (SOLAR_FILE, 3, 2, 12, 3, 1, 2, 5, 2, 3),
        ("EinheitenSolar_2.xml", 2, 1, 0, 0, 0, 0, 0, 0, 0),
        (WIND_FILE, 1, 0, 1, 0, 0, 0, 0, 0, 1),
    ]
    reasons = ["bad_number", "bad_number", "wrong_tag", "ill_formed", "ill_formed"]
    assert_rows(
        result.set_aside, "record_id reason", zip([10, 11, 12, 13, 15], reasons)
    )


@pytest.mark.parametrize("max_layers", [1, 2, 9])
def test_merge_handles_out_of_order_upserts_and_deletes(
    spark, centroids, tmp_path, max_layers
):
    def make_unit(kw, status="35"):
        return unit_xml(kw=kw, status=status, plz="01067")

    export_rows = [
        (n, unit_id, SOLAR_FILE, make_unit(n * 1000))
        for n, unit_id in enumerate([1, 1, 2, 3])
    ]
    newer_updates = [
        (5, 2, at(2), make_unit(1, "31")),
        (6, 3, at(2), make_unit(6000)),
        (7, 1, at(2), "<Einheit"),
    ]
    late_updates = [
        (8, 2, at(1), make_unit(8000)),
        (4, 3, at(2), make_unit(4000)),
        (9, 4, at(1), make_unit(9000)),
    ]
    table = CurrentUnitsTable(spark, str(tmp_path), max_layers)
    table.reset(
        make_dataframe(spark, schemas.REGISTER_RECORDS_SCHEMA, export_rows), centroids
    )
    base_files = read_parquet_bytes(tmp_path)
    for batch in (newer_updates, late_updates, late_updates):
        table.merge(
            make_dataframe(spark, schemas.REGISTER_UPDATES_SCHEMA, batch), centroids
        )
    expected = [(1, 1.0, None), (3, 6.0, at(2)), (4, 9.0, at(1))]
    assert_rows(table.read(), "unit_id capacity_mw changed_at", expected)
    assert (base_files.items() < read_parquet_bytes(tmp_path).items()) == (
        max_layers > 3
    )


def test_postcode_deduplication_keeps_last_line(spark, tmp_path):
    lines = [
        "lng,plz,lat",
        *(f"1067,{n}.5,1" for n in range(200)),
        "01067,,2",
        ",3,3",
        "555 ,4,4",
    ]
    (tmp_path / "codes.csv").write_text("\n".join(lines))
    with temporary_settings(spark, SMALL_SPLIT_CONFIG):
        lookup_df = postcode_centroids(
            read_postcodes(spark, str(tmp_path / "codes.csv"))
        )
        assert collect_sorted_rows(lookup_df) == [
            ("01067", None, 2.0, 201),
            ("0555 ", 4.0, 4.0, 1),
        ]


def test_cell_positions_are_preserved_across_file_splits(spark, tmp_path):
    lats = random.Random(1).sample(range(200), 200)
    for zone in ("01", "DE"):
        (tmp_path / f"csv/zone={zone}").mkdir(parents=True)
        lines = ["lat,lon,wind_mw,solar_mw", *(f"{lat},8.5,0,0.1" for lat in lats)]
        (tmp_path / f"csv/zone={zone}/grid.csv").write_text("\n".join(lines))
    with temporary_settings(spark, SMALL_SPLIT_CONFIG):
        cells_df = load_grids(spark, f"{tmp_path}/csv", f"{tmp_path}/table")
    expected = [
        (zone, position, lat)
        for zone in ("01", "DE")
        for position, lat in enumerate(lats)
    ]
    assert_rows(cells_df, "zone cell_position lat", expected)


def test_build_grid_overwrites_existing_grid_and_round_trips(spark, tmp_path):
    build_grid(units(spark, ("wind", 1.0, 1.0, 1.0)), str(tmp_path))
    rows = [
        ("wind", 47.25, 8.0, 2.0),
        ("solar", 47.7, 8.2, 0.5),
        ("solar", 47.2, 900.0, 1.0),
    ]
    grid_df = build_grid(units(spark, *rows), str(tmp_path))
    expected = [(0, 47.0, 900.0, 0.0, 1.0), (1, 47.5, 8.0, 2.0, 0.5)]
    (file,) = tmp_path.rglob("*.csv")
    assert file.read_text().startswith("lat,lon,wind_mw,solar_mw\n47.0,900.0,")
    for cells_df in (grid_df, read_grid(spark, str(tmp_path), "DE")):
        assert_rows(cells_df, "cell_no lat lon wind_mw solar_mw", expected)


def test_nearest_cell_across_the_pole_and_the_date_line(spark):
    cells = [("b", 0, 0, 180), ("B", 2, 0, -180), ("B", 3, 0, -180), ("N", 0, 89.9, 0)]
    coords = [(0, 179.9), (0, -179.550340), (0, -179.550330), (89.9, 180), (90.05, 180)]
    assigned_df = capacity_by_nearest_cell(
        units(spark, *(("wind", *coord, 1.0) for coord in coords)),
        make_dataframe(spark, schemas.GRID_CELLS_SCHEMA, cells),
    )
    expected = [("B", 2, 2, 50000), ("N", 0, 1, 22239), (None, None, 2, None)]
    assert_rows(assigned_df, "zone cell_no units max_distance_m", expected)


def test_sampling_points_have_lower_spread_than_grid_and_are_deterministic(spark):
    register_df = queries.unit_register_load(spark, data_folder("sf0.01"))
    points_df = queries.capacity_sampling_points(spark, data_folder("sf0.01"))
    points = np.array(
        collect_sorted_rows(points_df, "lat", "lon", "units", "capacity_mw", "spread")
    )
    producing_df = register_df.filter("capacity_mw > 0")
    sites = np.array(
        collect_sorted_rows(producing_df, "latitude", "longitude", "capacity_mw")
    )
    coords, capacity = sites[:, :2], sites[:, 2]
    cells = np.floor(coords * 2 + 0.5) / 2

    def compute_squared_distance(offsets):
        return ((offsets * (1, 0.63)) ** 2).sum(axis=-1)

    sq_distances = compute_squared_distance(coords[:, None] - points[:, :2])
    for column, weights in enumerate(
        [None, capacity, capacity * sq_distances.min(axis=1)], start=2
    ):
        totals = np.bincount(sq_distances.argmin(axis=1), weights)
        np.testing.assert_allclose(points[:, column], totals, atol=1e-9)
    assert len(points) <= len(np.unique(cells, axis=0))
    assert (
        points[:, 4].sum()
        <= 0.7 * (capacity * compute_squared_distance(coords - cells)).sum()
    )
    rerun_df = select_sampling_points(register_df.repartition(7))
    assert collect_sorted_rows(
        rerun_df, "point_no", "lat", "lon"
    ) == collect_sorted_rows(points_df, "point_no", "lat", "lon")


def test_isolated_units_each_get_a_sampling_point_regardless_of_location(spark):
    coords = [(50.0, 8.0), (50.5, 8.0), (5412345.5, -700.0)]
    rows = [("wind", *coord, 2.0) for coord in coords] + [("solar", 10.0, 10.0, 0.0)]
    points_df = select_sampling_points(units(spark, *rows))
    assert_rows(
        points_df, "lat lon units spread", [(*coord, 1, 0.0) for coord in coords]
    )

"""Small input tables covering edge cases. All data, including malformed text, is synthetic."""

from datetime import UTC, datetime, timedelta

from exolake.schemas import ARCHIVE_RENAMES

NAN = float("nan")
T0 = datetime(2024, 1, 31, 23, 30, tzinfo=UTC)
HOUR = timedelta(hours=1)
WEEK = timedelta(days=7)
MICRO = timedelta(microseconds=1)
HEADER = ",".join(ARCHIVE_RENAMES)
QUOTED_RESPONSE = (
    f'{HEADER}\r\n"S","New b",2020.0,1,2,3,4,5,6,7\r\n \r\nS,"a,""b""",2020.5\r\n'
)


def page(text: str) -> str:
    return f'<p><span>terrestrial</span><div class="a custom-field"><span>{text}</span></div>'


def url(slug: str) -> str:
    return f"https://catalog.example/{slug}/"


def edit(
    edit_no: int, operation: str, table: str, key, column=None, value=None
) -> tuple:
    return edit_no, T0, operation, table, key, column, value


EDGE_CASE_TABLES = {
    "archive_planets": [
        (-5, "Veldra-1", None, 2009, 1.0, 1.0, 1.0, 1.0, 0.0, 255.0, 1.0),
        (1, "Veldra-1", "Veldra-1 b", 2010, 365.0, 1.0, 1.1, 1.2, 0.0, 260.0, 1.0),
        (2, "Veldra-1", "Veldra-1 b", 2014, 9.0, 2.5, 9.0, 9.0, 0.9, 9.0, 9.0),
        (3, "Veldra-1", "VELDRA 1\u00a0B", 2015, NAN, NAN, NAN, NAN, NAN, NAN, NAN),
        (4, "Nowhere", "Lost b", 2019),
        (5, "Veldra-1", "Lost b", 2020),
        (7, None, "Hostless b", None),
        (8, "Ködra", "", 2020, 0.0, 0.0, -1.0, 0.0),
        (9, "Ködra", "NA", 2021),
        (10, "Ködra", "Ξ Ködra c", 2021, 3.0, 0.7),
        (11, "Twin A", "Twin A b", 2022),
        (12, "", ' "Odd", name\r\n', 2022),
        (13, "Ködra", "Near 100 b", 2023),
        (14, "Ködra", "\U0001f30d b", 2023),
        (15, "Ködra", "\uff21 b", 2023),
        (16, "Ködra", "Slow b", 2023),
        (2**40, "None", "Far b", -3),
    ],
    "host_measurements": [
        ("Veldra-1", "Veldra-1", 5000.0, 0.5, NAN, None, "r", T0, T0 + WEEK),
        ("Veldra-1", "Veldra-1", 6000.0, -0.5, None, 0.1, "r", T0, T0 + WEEK + MICRO),
        ("Veldra-1", "Veldra-1", 6000.0, -0.5, None, 0.1, "r", T0, T0 + WEEK + MICRO),
        ("Veldra-1", None, 1.0, 1.0, 1.0, 1.0, None, None, T0),
        (
            "Ködra",
            "Alias",
            3000.0,
            None,
            None,
            None,
            None,
            T0 + HOUR,
            T0 + HOUR - MICRO,
        ),
        ("Ködra", "Ködra", 4000.0, None, None, None, None, T0, T0),
        ("Ködra", "Veldra-1", 4500.0, None, None, None, None, T0, T0),
        ("Twin A", "Twin", NAN, NAN, NAN, NAN, None, T0, T0),
        ("Twin B", "Twin", None, None, None, None, None, T0, T0),
        ("", "", 2400.0, None, None, None, None, T0, T0),
        (None, "Veldra-1", 1.0, None, None, None, None, T0, T0),
        (None, "Lonely", None, None, None, None, None, T0, T0),
        (None, None, None, None, None, None, None, None, T0),
    ],
    "supplement_rows": [
        (1, "Unmatched z", "0.1", "Never", "Nowhere"),
        (
            2,
            "ξ-KÖDRA\tc",
            " +.5e0 ",
            "Transit ",
            "Dome",
            "N/A",
            "1,25",
            "<0.5",
            "1d",
            "inf",
            "5.",
        ),
        (
            4,
            "veldra1b",
            "0.9",
            "Transit",
            None,
            "Heron",
            "10",
            "0.9",
            "1.5",
            "0.7",
            "2",
        ),
        (5, "Veldra\u20091 b", "0.2", "Imaging", 'Dome, "Old"', "Anvil", "99"),
        (6, None, "0.3", "Nameless", "Nameless"),
        (7, "NA", "0.3", "Marker", "Marker"),
        (8, " - ", "0.4", "Blank", "null"),
        (9, "Near 101 b"),
        (10, "Near 1000 b"),
        (11, "ear 100 b"),
        (12, "Near 010 b"),
        (13, "\U0001f30e b"),
    ],
    "type_cache": [
        (1, "Veldra-1 b", "ice giant"),
        (2, "Veldra-1 b", "terrestrial"),
        (3, "Near 100 b", "gas giant"),
        (4, "Near 100 b", "n/a"),
        (5, None, "Gas Giant"),
        (6, "null", "ice giant"),
        (7, " Slow b ", "terrestrial "),
        (8, "Withdrawn b", None),
        (9, 'a "b",\r\nc\\', "super Earth"),
    ],
    "catalog_pages": [
        (1, url("ξ-ködra-c"), T0, 200, page("gas giant")),
        (2, url("ξ-ködra-c"), T0, 203, page("&nbsp;A super&#32;Earth <b> or</b> not")),
        (2, url("ξ-ködra-c"), T0, 203, page("&nbsp;A super&#32;Earth <b> or</b> not")),
        (3, url("slow-b"), T0 + HOUR, None, page("gas giant")),
        (4, url("slow-b"), T0, 200, page("Neptune-like")),
        (5, url("near-100-b"), T0, 200, page("a gas giant or NEPTUNE-LIKE")),
        (6, url("near-100-b"), T0 + 9 * WEEK, 500, page("terrestrial")),
        (7, url("lost-b"), T0 + HOUR / 2, 404, page("terrestrial")),
        (8, url("twin-a-b"), T0 + HOUR / 2 - MICRO, 200, None),
        (9, url("far-b"), T0, 200, page("gas <b>giant</b>")),
        (10, url("hostless-b"), T0, 399, page("")),
    ],
    "pages": [
        (1, None, None),
        (2, None, ""),
        (
            3,
            None,
            "<h1>no</h1><ARTICLE><!-- <h1>no</h1> --><div><H1> A <i>&amp; B </div>C",
        ),
        (4, None, "<article><script>'<h1>no</h1>'</script></article><h1>no</h1>"),
    ],
    "archive_replies": [
        (9, T0, 200, QUOTED_RESPONSE),
        (9, T0, 200, QUOTED_RESPONSE),
        (1, T0, None, f"{HEADER}\nS,Timeout b"),
        (2, T0, 400, f"{HEADER}\nS,Error b"),
        (3, T0, 200, None),
        (4, T0, 200, " \n\t\r\n"),
        (5, T0, 200, "<html>no table</html>"),
        (6, T0, 200, 'pl_name,hostname\nFine b,S\n"Cut off'),
        (7, T0, 200, "pl_name,hostname\nWide b,S,"),
        (
            8,
            T0,
            200,
            '\nx,"pl_name",disc_year,pl_name\n1,New b,1e10,Second\n,"NA",1e3\n, q"t ,<1',
        ),
        (10, T0, 200, HEADER),
        (11, T0, 200, "pl_name\nVeldra-1 b"),
    ],
    "catalog_edits": [
        edit(2, "update", "planets", "Veldra-1 b", "esi", " .25 "),
        edit(2, "update", "planets", "Veldra-1 b", "esi", " .25 "),
        edit(1, "update", "planets", "Veldra-1 b", "esi", "0.5"),
        edit(3, "update", "planets", "Veldra-1 b", "esi", "1e39"),
        edit(4, "update", "planets", "Veldra-1 b", "planet_type", None),
        edit(5, "update", "planets", "Veldra-1 b", "planet_type", ""),
        edit(6, "update", "planets", "Veldra-1 b", "discovery_year", "0042"),
        edit(7, "update", "planets", "Veldra-1 b", "discovery_year", "2020\n"),
        edit(8, "update", "planets", "Veldra-1 b", "ESI", None),
        edit(9, "update", "planets", "Veldra-1 b", None, "1"),
        edit(10, "update", "planets", None, "planet_type", "ocean"),
        edit(11, "update", "stars", "Veldra-1 c", "esi", "0"),
        edit(20, "rename", "planets", "Veldra-1 b", None, "Early"),
        edit(21, "rename", "planets", "Veldra-1 b", None, "Fresh name"),
        edit(22, "rename", "planets", "Veldra-1 c", None, "Contested"),
        edit(23, "rename", "planets", "Veldra-1 d", None, "Contested"),
        edit(24, "rename", "planets", "Veldra-1 e", None, "Veldra-1 b"),
        edit(25, "rename", "planets", "Stray b", None, "Loop"),
        edit(26, "rename", "planets", "Stray b", None, None),
        edit(27, "rename", "planets", "Loop", None, "Loop"),
        edit(28, "rename", "planets", "Not stored", None, "Fresh name"),
        edit(29, "rename", "planets", "Dim b", None, ""),
        edit(30, "rename", "planets", None, None, "Nobody"),
        edit(40, "delete", "planets", "Veldra-1 d"),
        edit(41, "update", "planets", "Veldra-1 d", "esi", "1"),
        edit(42, "delete", "stars", "Dim"),
        edit(43, "delete", "stars", "Missing star"),
        edit(44, "delete", "systems", "Veldra-1"),
        edit(45, "delete", "methods", "Transit"),
        edit(46, "delete", "facilities", None),
        edit(47, "delete", "planets", None),
    ],
    "stored_methods": [
        (7, "Transit"),
        (3, "Transit"),
        (4, "Astrometry"),
        (5, "Unused"),
    ],
    "stored_facilities": [(-2, 'Dome, "Old"'), (1, "Veldra Orbital Telescope")],
    "stored_systems": [
        ("Veldra-1", "Heron", 10.0, 0.8, 1.5, 0.7, 2.0),
        ("Swapped", None, NAN, 1.5, 0.8, 0.5, NAN),
        ("Starless", " trailing ", 3.0),
    ],
    "stored_stars": [
        ("Veldra-1", "Veldra-1", 5200.0, 0.0, 4.5, 0.0),
        ("Companion", "Veldra-1", 30000.0, 5.0),
        ("Dim", "Swapped", 2399.9, NAN),
        ("Ködra", "Missing system", NAN, 0.0),
        ("O'Rogue", None),
    ],
    "stored_planets": [
        (
            "Veldra-1 b",
            "Veldra-1",
            7,
            1,
            "terrestrial",
            2010,
            365,
            0.8,
            1,
            1,
            0,
            255,
            1,
            0.9,
        ),
        (
            "Veldra-1 c",
            "Veldra-1",
            3,
            1,
            "Unknown",
            None,
            None,
            0.8,
            0,
            5,
            None,
            -1,
            None,
            0.9,
        ),
        (
            "Veldra-1 d",
            "Veldra-1",
            4,
            -2,
            None,
            -3,
            NAN,
            NAN,
            NAN,
            NAN,
            NAN,
            NAN,
            NAN,
            NAN,
        ),
        (
            "Veldra-1 e",
            "Veldra-1",
            None,
            None,
            "Gas Giant",
            2020,
            1.0,
            2.5,
            11.0,
            300.0,
        ),
        ("Veldra-1 a", "Veldra-1", 99, 99, "gas giant", 2020),
        ("Veldra-1 z", "Veldra-1", 4, None, "gas giant", 2020, 1.0, -1.0),
        (
            "Dim b",
            "Dim",
            4,
            1,
            "super Earth",
            2021,
            1.0,
            1.0,
            None,
            None,
            None,
            300.0,
            None,
            0.5,
        ),
        (
            "Ξ Ködra c",
            "Ködra",
            None,
            None,
            None,
            2021,
            3.0,
            0.7,
            None,
            None,
            None,
            None,
            None,
            0.4,
        ),
        ("Stray b", "Missing star", None, None, None, 2021, 1.0, 1.0),
        ("Rogue b", None, None, None, None, 2021, 1.0, 1.0),
    ],
}

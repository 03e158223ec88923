"""A small data folder of awkward rows. All of it, damaged lines too, is made up for the tests."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LONG = pa.int64()
TEXT = pa.string()
VECTOR = pa.list_(pa.float64())
POSITION_FIELDS = {"line_id": LONG, "file_name": TEXT, "line_no": LONG}
SCHEMAS = {
    "rating_log": dict(
        seq=LONG, user_id=LONG, item_id=LONG, rating=pa.float64(), rated_at=LONG
    ),
    "play_log": dict.fromkeys(
        "userid played_at artid artname traid traname".split(), TEXT
    ),
    "movie_catalog": dict(seq=LONG, item_id=LONG, title=TEXT, genres=TEXT),
    "user_vectors": dict(user_id=LONG, features=VECTOR),
    "item_vectors": dict(item_id=LONG, features=VECTOR),
    "cluster_centers": dict(cluster_id=LONG, features=VECTOR),
    "rec_requests": dict(request_id=LONG, user_id=LONG, num_recs=pa.int32()),
    "play_lines": dict(POSITION_FIELDS, raw_line=TEXT),
    "rating_lines": dict(POSITION_FIELDS, raw_line=TEXT),
    "movie_csv_lines": dict(POSITION_FIELDS, raw_line=TEXT),
    "movie_psv_lines": dict(POSITION_FIELDS, raw_line=pa.binary()),
}

USERS = [-(2**62), -3, 0, *range(1, 20), 2**40, 2**62 + 1]
ITEMS = [-7, 0, *range(3, 60, 3), 2**33, 2**62 + 1]

RATING_LINES = [
    "1|3|4.5|100",
    "1|3|2|",
    "2|6|0|100",
    "2|6|0|100",
    "3|9|77.25|100",
    "007|0012|3|100",
    "|||",
    "4||3|100",
    "",
    "4|9|3",
    "4|9|3|100|extra",
    "4|9|3.|100",
    "4|9|.5|100",
    " 4|9|3|100",
    "-4|9|3|100",
    "4|9|1e0|100",
    "4|9|3|100 ",
    "٤|9|3|100",
    "999999999999999999|9|3|100",
    "1000000000000000000|9|3|100",
    '"5"|"9"|"3.5"|""',
    '"5|9|3|100',
    "userId|movieId|rating|timestamp",
]
MOVIE_LINES = [
    "3,Header that looks like a row,Drama",
    '3,"Long Road, The (1999)",Drama|Romance',
    "3,Sent twice,Drama",
    '6,"He said ""go""",',
    '9,"",""',
    '12,"""",x',
    "15,Title 15,Drama",
    "70,Back\\slash\\,Drama",
    ",No id,Drama",
    '"71", padded ,Drama',
    '72,"' + 'long, "" ' * 4000 + '",Drama',
    '73,"Unclosed,Drama',
    '74,Stray " quote,Drama',
    '75,"Text" after,Drama',
    "76,Too,many,fields",
    "x77,Bad id,Drama",
    "",
]
PLAYS = [
    ("user_000012", "2023-05-06T07:08:09Z", "a", "Artist", "t", "Track"),
    ("user_000012", "2023-05-06T07:08:09Z", "a", "Artist", "t", "Track"),
    ("USER_12", "not a time", "a", "Artist", "other", "Track"),
    ("😀😀😀😀😀7", "x", "a", "Artist", "t", '"Quoted'),
    ("user_999999999999999999", "x", "a", "B - C", "t", "A"),
    ("user_1", "x", "a", "C", "t", "A - B"),
    *(
        ("user_2", "x", "a", "A", "t", name)
        for name in ("Untitled", "[Untitled]", "untitled")
    ),
    *(
        ("user_2", "x", "a", "A", "t", name)
        for name in ("Untitled ", "é", "é", "￮", "😀")
    ),
    *(
        (user, "x", "a", "A", "t", "T")
        for user in ("anon", "user_", "user_guest", "user_1 ")
    ),
    *(
        (user, "x", "a", "A", "t", "T")
        for user in ("user_-1", "user_1\u0085", "user_" + "1" * 19)
    ),
    *(
        tuple(None if j == null_index else "user_3" for j in range(6))
        for null_index in range(6)
    ),
]


def write_table(
    folder: Path, name: str, rows: list[tuple], file_name: str | None = None
) -> str:
    """Write rows to Parquet using the named table's schema and return the file path."""
    schema = pa.schema(SCHEMAS[name].items())
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / f"{file_name or name}.parquet"
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )
    return str(path)


def to_line_rows(lines_by_file: dict[str, list]) -> list[tuple]:
    """Convert each file's lines to ``(line_id, file_name, line_no, raw_line)`` rows."""
    rows = [
        (name, line_no, line)
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return [(2 * i, *row) for i, row in enumerate(rows)]


def make_edge_case_ratings() -> list[tuple]:
    """Build a shuffled, skewed rating log: user 1 has a third of the rows and rates every item."""
    rng = random.Random(1)
    ratings = [None, 0.0, 0.0, *(half_stars / 2 for half_stars in range(1, 11))]
    timestamps = [None, -1, 0, 86_399, 86_400, 1_700_000_000]
    user_ids = [None, *USERS[:-3], USERS[-1], *[1] * 11]
    rows = [
        tuple(map(rng.choice, (user_ids, [None, *ITEMS], ratings))) for _ in range(450)
    ]
    rows += [(1, item, 3.0) for item in ITEMS] + [(2**40, 3, 4.0), (2**40, 3, 0.0)]
    rating_log = [
        (3 * i - 50, *row, rng.choice(timestamps)) for i, row in enumerate(rows)
    ]
    rng.shuffle(rating_log)
    return rating_log


def write_edge_case_tables(folder: Path) -> Path:
    rng = random.Random(2)

    def make_vector() -> list[float]:
        return [rng.randint(-4, 4) / 4 for _ in range(10)]

    def make_vector_rows(ids: list[int]) -> list[tuple]:
        overrides = {0: shared_vector, 3: shared_vector, 4: [0.0] * 10}
        return [
            (key, overrides.get(i % 6) or make_vector()) for i, key in enumerate(ids)
        ]

    shared_vector = make_vector()
    movies = [
        (item, None if item == 9 else f"Title {item}") for item in reversed(ITEMS[1:])
    ]
    movies += [
        (None, "No id"),
        (6, "Listed twice"),
        (1000, "It's unrated"),
        (9, "Too late"),
    ]
    requests = [
        (1, None),
        (2, 3),
        (2, 40),
        (None, 5),
        (404, 5),
        (5, 0),
        (6, -1),
        (0, 2**31 - 1),
    ]
    requests += [(user, 2) for user in (19, 2**40, USERS[0], USERS[-1])]
    psv_suffix = "|01-Jan-1994|||" + "|".join("0" * 19)
    psv_lines = [
        f"3|Café Ñandú{psv_suffix}",
        f'|"quote\x85{psv_suffix}',
        f"4|{psv_suffix}",
        f"x|T{psv_suffix}",
        "5|cut",
        "",
    ]
    play_lines = ["\t".join(field or "" for field in play) for play in PLAYS]
    play_lines += [
        "user_5\tx\ta\tNew\tt\tA song",
        "",
        "\t" * 5,
        "\t" * 6,
        "user_5,x,a,A,t,T",
    ]
    tables = {
        "rating_log": make_edge_case_ratings(),
        "play_log": PLAYS,
        "movie_catalog": [(5 * i, *movie, None) for i, movie in enumerate(movies)],
        "user_vectors": make_vector_rows([*USERS[1:], 500]),
        "item_vectors": make_vector_rows([item for item in ITEMS if item != 12]),
        "cluster_centers": [
            (8, shared_vector),
            (2, shared_vector),
            (5, make_vector()),
            (-1, [9.0] * 10),
        ],
        "rec_requests": [(100 - i, *request) for i, request in enumerate(requests)],
        "play_lines": to_line_rows({"a.tsv": play_lines, "b.tsv": play_lines[:3]}),
        "rating_lines": to_line_rows(
            {
                "z.tsv": [line.replace("|", "\t") for line in RATING_LINES],
                "a.tsv": ["1\t3\t0\t1", "1\t6\t3\t1", "1\t9\t5\t1"],
                "b.csv": [line.replace("|", ",") for line in RATING_LINES],
                "header_only.csv": ["userId,movieId,rating,timestamp"],
                "notes.txt": ["1\t2\t3\t4"],
            }
        ),
        "movie_csv_lines": to_line_rows({"movies.csv": MOVIE_LINES}),
        "movie_psv_lines": to_line_rows(
            {"movies.psv": [line.encode("latin-1") for line in psv_lines]}
        ),
    }
    for name, rows in tables.items():
        write_table(folder, name, rows)
    return folder

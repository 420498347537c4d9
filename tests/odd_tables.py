"""Small test tables covering every data quality issue that the jobs must handle.

All titles, names and malformed lines are synthetic.
"""

import random
from datetime import datetime, timedelta

SEED = 5
SECONDS_PER_DAY = 86_400
YEAR_START_TS = {
    2021: 1_609_459_200,
    2022: 1_640_995_200,
    2023: 1_672_531_200,
    2025: 1_735_689_600,
}
MAX_ID = 2**63 - 1
HOT_ITEM = 3
BOT = 7
FLOODED_ITEM = 11
UNLISTED_ITEM = 999

INVALID_RATINGS = [
    (None, 1, 3.0, 10),
    (1, None, 3.0, 10),
    (1, 1, None, 10),
    (1, 1, 3.0, None),
    (None, None, None, None),
    *(
        (1, 1, rating, 10)
        for rating in (0.0, -1.0, 5.5, 45.0, float("nan"), float("inf"))
    ),
]

INVALID_RATING_LINES = [
    ("", "blank"),
    ("   ", "blank"),
    ("\t", "field_count"),
    ("1::2::3", "field_count"),
    ("1::2::3::4::web", "field_count"),
    ("1::2::3::4::", "field_count"),
    ("1,2,3,4", "field_count"),
    ("user::movie::rating::time", "bad_number"),
    ("1:::2::3::4", "bad_number"),
    ("::::::", "bad_number"),
    ('"1"::2::3::4', "bad_number"),
    ("+1::2::3::4", "bad_number"),
    ("1::2.0::3::4", "bad_number"),
    ("1::2::3,5::4", "bad_number"),
    ("1::2::3.::4", "bad_number"),
    ("1::2::.5::4", "bad_number"),
    ("1::2::1e0::4", "bad_number"),
    ("1::2::NaN::4", "bad_number"),
    ("1::2::\t3::4", "bad_number"),
    ("1::2::3::4\r", "bad_number"),
    ("1::٢::3::4", "bad_number"),
    ("\ufeff1::2::3::4", "bad_number"),
    (f"{MAX_ID + 1}::2::3::4", "bad_number"),
    (f"1::{MAX_ID + 1}::45::4", "bad_number"),
    ("1::2::3::01609459200", "bad_number"),
    ("1::2::0::4", "off_scale"),
    ("1::2::-1::4", "off_scale"),
    ("1::2::5.01::4", "off_scale"),
]

VALID_RATING_LINES = [
    (" 1 :: 2 :: 3.50 :: 4 ", (1, 2, 3.5, 4)),
    ("007::-0::05::-3600", (7, 0, 5.0, -3600)),
    (f"{MAX_ID}::{-MAX_ID - 1}::0.5::9999999999", (MAX_ID, -(2**63), 0.5, 9999999999)),
    (f"{'0' * 30}1::2::3.25::0", (1, 2, 3.25, 0)),
]

MOVIE_LINES = [
    ('1::"Quoted" Harbor, The (1995)::A', (1, '"Quoted" Harbor, The (1995)', "A")),
    ("2::Part: Two (1999)::A::extra", (2, "Part: Two (1999)", "A::extra")),
    ("3::Short", (3, "Short", "")),
    ("4", (4, "", "")),
    (" 5 :: Padded ::: B ", (5, " Padded ", ": B ")),
    ("6::Carriage\rReturn::A", (6, "Carriage\rReturn", "A")),
    ("500::\U0001f3ac after all::A", (500, "\U0001f3ac after all", "A")),
    ("500::\uff21 before the emoji::A", (500, "\uff21 before the emoji", "A")),
    ("x::Title::A", (None, "Title", "A")),
    ("+8::Title::A", (None, "Title", "A")),
    ("\ufeff8::Title::A", (None, "Title", "A")),
    (f"{MAX_ID + 1}::Title::A", (None, "Title", "A")),
    ("", (None, "", "")),
]

_GENRES = [
    "Farce",
    "Farce|Heist",
    "heist| Farce ||Heist",
    "Spy",
    "Spy|Space",
    "Space",
    "",
    None,
]
_EDGE_CASE_TITLES = {
    1: None,
    2: "Twin (1999)",
    4: "Twin (1999)",
    5: "TWIN (1999)  ",
    6: "Two Years (1890) Later (1998)",
    8: "A Range (1998-2001)",
    9: "雲橋 \U0001f3ac (٢٠٠٠)",
    10: "",
}


def build_tables() -> dict[str, list[tuple]]:
    """Generate deterministic rows for every table, keyed by table name."""
    rng = random.Random(SEED)
    ratings = _ratings(rng)
    movies = [
        (
            item,
            _EDGE_CASE_TITLES.get(item, f"Reel {item} ({1990 + item % 36})"),
            rng.choice(_GENRES),
        )
        for item in [*range(90), MAX_ID]
    ]
    casts = [
        None,
        [],
        [None],
        [None, "Zoë Ulm"],
        ["Zoe Ulm", "Zoë Ulm"],
        ["Ivo Kesh", "Ivo Kesh"],
    ]
    feed = _build_feed(rng)
    file_names = ["007", "part one+%41=x.dat", ""]
    rating_lines = ["::".join(map(str, row)) for row in ratings]
    rating_lines += [line for line, _ in INVALID_RATING_LINES + VALID_RATING_LINES] * 2
    movie_lines = [
        f"{item}::{title or ''}::{genres or ''}" for item, title, genres in movies[5:]
    ]
    movie_lines += [line for line, _ in MOVIE_LINES] * 2
    return {
        "ratings": rng.sample(
            ratings + INVALID_RATINGS, len(ratings) + len(INVALID_RATINGS)
        ),
        "movies": movies,
        "movie_details": [
            (
                item,
                rng.choice([None, 0, -5, 10**6, 7 * 10**7, 10**12]),
                rng.choice(casts),
            )
            for item in [*range(2, 80), UNLISTED_ITEM]
        ],
        "rating_lines": [(rng.choice(file_names), line) for line in rating_lines],
        "movie_lines": [(rng.choice(file_names), line) for line in movie_lines],
        "rating_feed": feed,
        "score_requests": _build_requests(rng, ratings, feed),
        "orders": _build_orders(rng),
    }


def valid_ratings() -> list[tuple]:
    """Return the rows of ``build_tables()["ratings"]`` that are valid for analysis."""
    return _ratings(random.Random(SEED))


def _random_rating(rng: random.Random, user: int, item: int) -> float:
    return min(10, max(1, round(4 + user % 3 + item % 4 + rng.gauss(0, 1.5)))) / 2


def _ratings(rng: random.Random) -> list[tuple]:
    def random_timestamp() -> int:
        return YEAR_START_TS[rng.choice([2021, 2022, 2023])] + rng.randrange(
            2 * SECONDS_PER_DAY, 9 * SECONDS_PER_DAY
        )

    pairs = [(rng.randrange(60), int(80 * rng.random() ** 2)) for _ in range(900)]
    pairs += [(rng.randrange(90), HOT_ITEM) for _ in range(400)]
    pairs += [(BOT, item) for item in range(76)]
    pairs += [
        (rng.randrange(60), rng.choice([UNLISTED_ITEM, MAX_ID])) for _ in range(30)
    ]
    pairs += [(-MAX_ID, 1), (2000, 2000), (2001, 2000), (2001, 2001), (2000 + 10, 2002)]
    rows = [
        (user, item, _random_rating(rng, user, item), random_timestamp())
        for user, item in pairs
    ]
    rows += [(user, user % 80, 5.0, random_timestamp()) for user in range(1000, 1025)]
    outlier_timestamps = [-3600, -1, 0, *range(9, 10**9, 10**8 // 3)]
    rows += [(user, 1, 3.25, ts) for user, ts in enumerate(outlier_timestamps)]
    rows += [(user, item, 0.5, ts) for user, item, _, ts in rng.sample(rows, 30)]
    return rows + rng.sample(rows, 60) * 3


def _build_feed(rng: random.Random) -> list[tuple]:
    start_ts = YEAR_START_TS[2025]
    rows = []
    for _ in range(240):
        user, item = rng.randrange(50, 110, 4), rng.choice(
            [HOT_ITEM, rng.randrange(70, 100, 5)]
        )
        rows.append(
            (
                user,
                item,
                _random_rating(rng, user, item),
                start_ts + rng.randrange(60) * 7_200,
            )
        )
    rows += [(user, FLOODED_ITEM, 0.5, start_ts + user) for user in range(14)]
    rows += [(1, 1, 2.0, -1), (2, 1, 2.0, -SECONDS_PER_DAY), *INVALID_RATINGS]
    rng.shuffle(rows)
    events = []
    for event_id, row in enumerate(rows):
        delay = rng.choice(
            [
                -300,
                0,
                0,
                5,
                SECONDS_PER_DAY,
                SECONDS_PER_DAY + 0.000001,
                3 * SECONDS_PER_DAY,
            ]
        )
        base_arrival_time = datetime(1970, 1, 1) + timedelta(
            seconds=max(row[3] or 0, start_ts)
        )
        events.append((event_id, *row, base_arrival_time + timedelta(seconds=delay)))
    return events + rng.sample(events, 25)


def _build_requests(
    rng: random.Random, ratings: list[tuple], feed: list[tuple]
) -> list[tuple]:
    requests = [
        (
            user,
            item,
            (ts or 0) - rng.choice([-1, 0, 600, SECONDS_PER_DAY, SECONDS_PER_DAY + 1]),
        )
        for _, user, item, _, ts, _ in rng.sample(feed, 120)
    ]
    requests += [(user, item, ts) for user, item, _, ts in rng.sample(ratings, 20)]
    requests += [
        *requests[:10],
        (None, 1, 0),
        (1, None, 0),
        (1, 1, None),
        (None, None, None),
        (1, 85, 0),
    ]
    return [(request_id, *row) for request_id, row in enumerate(requests)]


def _build_orders(rng: random.Random) -> list[tuple]:
    customer_ids = [rng.choice([None, 1, rng.randrange(250)]) for _ in range(700)]
    prices = [
        round(50 * ((customer_id or 0) % 7) + rng.gauss(0, 220), 2)
        for customer_id in customer_ids
    ]
    prices[:24] = [None, float("nan"), float("inf"), -float("inf"), *[99.0] * 20]
    priorities = rng.choices(
        ["1-URGENT", "1-urgent", "5-LOW ", "5-LOW", "", None], k=len(prices)
    )
    return list(zip(range(-5, MAX_ID, 10**15), customer_ids, prices, priorities))

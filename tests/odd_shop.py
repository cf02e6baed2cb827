"""Synthetic shop dataset covering the edge cases and invalid rows that the jobs must handle.

All names, text and malformed lines in this module are synthetic.
"""

import json
import random
from datetime import UTC, datetime, timedelta

NAN = float("nan")
LARGE_INT = 2**40

USER_KEYS = ["ann", "Ann", " ann", "ann ", "b,ob", 'say "hi"', "7"]
USER_KEYS += ["\u00e9", "e\u0301", "～", "\U0001f3b8", "#x"]
USER_KEYS += ["user_id", "back\\slash", "two\nlines"] + [f"u{n}" for n in range(15)]
PRODUCT_KEYS = ["A", "a", " A", "007", "7", "～", "\U0001f941"] + [
    f"P{n}" for n in range(18)
]
INVALID_KEYS = [None, "", "unknown"]

USER_NUMS = [0, -3, LARGE_INT, LARGE_INT + 1, 2**62, 2**32, *range(1, 31)]
PRODUCT_NUMS = [LARGE_INT + 5, 0, -1, 2**32, 2**53 + 1, *range(2, 28)]

# Period boundaries, daylight saving transitions, and the publication date of the recommendation lists.
TIMES = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 11, 59, 59, 999999),
    datetime(2024, 3, 10, 12),
    datetime(2024, 9, 30, 23, 59, 59),
    datetime(2024, 10, 1),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 12, 31, 23, 59, 59),
    datetime(1969, 12, 31, 23),
]

CATEGORIES = [
    None,
    [],
    [None],
    ["Gear"],
    ["Gear", None, "Synths"],
    ["Gear", "Keys", "Synths"],
    ["Gear", "Keys", "Pianos"],
    ["Gear", "keys"],
    ["Gear > Keys"],
    ["Gear", ""],
]
IMAGES = [
    None,
    [],
    [None, {"large": "b"}],
    [{"large": None}, {"large": "b"}],
    [{"large": "a"}],
    [{"large": ""}],
]
DETAILS = [
    None,
    [],
    [("color", "red"), ("Color", "Blue")],
    [("color", ""), (" Color ", None), ("Item Weight", "7 pounds")],
    [
        ("Product Dimensions", ""),
        ("Date First Available", "May 1, 2020"),
        ("É", "1"),
        ("é", "1"),
    ],
]
PRICES = [None, "", " ", "0", "-0.00", " 0.0 ", "19.99", " 5 ", "+007"]
PRICES += ["n/a", "NaN", "1e3", "1,020.25", ".5", "5.", "5\n"]

MALFORMED_JSON = [
    None,
    "",
    " ",
    "null",
    "[]",
    "7",
    '"text"',
    "{",
    "{}",
    '{"parent_asin": "A"',
    "{'parent_asin': 'A'}",
]


def make_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    reviews = _make_reviews(rng)
    return {
        "reviews": reviews,
        "users": list(
            zip(
                [*USER_KEYS[:-2], "ann", "u1", None, None, "", "idle", "lone", "twin"],
                USER_NUMS,
            )
        ),
        "products": list(
            zip(
                [*PRODUCT_KEYS[:-2], "A", "P1", None, None, "", "idle", "far", "near"],
                PRODUCT_NUMS,
            )
        ),
        "meta": _make_meta(rng),
        "review_lines": _with_line_ids(_make_review_lines(rng, reviews)),
        "meta_lines": _with_line_ids(_make_meta_lines(rng)),
        "id_lines": [(3 * i, *line) for i, line in enumerate(_make_id_lines())],
        "user_factors": _make_vectors(rng, [*USER_NUMS[:26], 999]),
        "item_factors": _make_vectors(rng, [*PRODUCT_NUMS[:21], 999]),
        "served_recommendations": _make_served_recommendations(rng),
        "served_neighbours": _make_neighbours(rng),
        "site_requests": _make_requests(rng),
    }


def _with_line_ids(lines: list) -> list[tuple]:
    return [(LARGE_INT + 2 * i, line) for i, line in enumerate(lines)]


def _make_reviews(rng: random.Random) -> list[tuple]:
    ratings = [1.0, 2.0, 3.0, 4.0, 5.0] * 4 + [
        1.5,
        4.5,
        3.75,
        None,
        NAN,
        0.0,
        5.5,
        float("inf"),
    ]
    pairs = [
        (rng.choice(USER_KEYS + INVALID_KEYS), rng.choice(PRODUCT_KEYS + INVALID_KEYS))
        for _ in range(260)
    ]
    pairs += [(rng.choice(USER_KEYS), "P0") for _ in range(130)] + [
        ("lone", "far"),
        ("twin", "far"),
        ("twin", "near"),
    ]
    reviews = []
    for user, product in pairs:
        reviewed_at = rng.choice([*TIMES, None])
        loaded_at = (reviewed_at or TIMES[0]) + timedelta(
            hours=rng.choice([-1, 0, 12, 500]), seconds=rng.choice([0, 1])
        )
        variant = rng.choice([product, product, "A", "V1", "V2", None, ""])
        reviews.append(
            (
                user,
                product,
                variant,
                rng.choice(ratings),
                rng.choice([None, "", "fine"]),
                reviewed_at,
                loaded_at,
            )
        )
    return [
        (LARGE_INT - 7 * i, *review) for i, review in enumerate(reviews + reviews[:20])
    ]


def _make_meta(rng: random.Random) -> list[tuple]:
    keys = [*PRODUCT_KEYS[:-4], *PRODUCT_KEYS[:6], None, None, "", "catalog only"]
    return [
        (
            meta_id,
            key,
            rng.choice([None, "", f"Title {meta_id}"]),
            rng.choice([None, NAN, 5.0, 4.5, 4.5, 4.0]),
            rng.choice([None, 49, 50, 50, 900, LARGE_INT]),
            PRICES[i % len(PRICES)],
            rng.choice(IMAGES),
            rng.choice(CATEGORIES),
            rng.choice(DETAILS),
        )
        for i, (meta_id, key) in enumerate(
            zip(rng.sample(range(-5, 200), len(keys)), keys)
        )
    ]


def _make_review_lines(rng: random.Random, reviews: list[tuple]) -> list:
    timestamps = [
        0,
        -1,
        253402300799999,
        253402300800000,
        1735689703227,
        1.5e12,
        10**30,
        "last week",
        None,
    ]
    records = [
        {
            "user_id": rng.choice([*USER_KEYS, *INVALID_KEYS, 7, ["ann"]]),
            "parent_asin": rng.choice([*PRODUCT_KEYS, *INVALID_KEYS, 7]),
            "asin": rng.choice([*PRODUCT_KEYS, None, 7]),
            "rating": rng.choice([1, 5, 5.0, 2.5, 4, 3, 0, 5.01, "5", None, True]),
            "text": rng.choice(["", ' "café"\n ', None, 3, {"a": 1}]),
            "timestamp": rng.choice(timestamps),
        }
        for _ in range(120)
    ]
    for _, user, product, _, _, _, reviewed_at, _ in reviews[:30]:
        millis = reviewed_at and int(reviewed_at.replace(tzinfo=UTC).timestamp() * 1000)
        records.append(
            {"rating": 2, "parent_asin": product, "user_id": user, "timestamp": millis}
        )
    lines = [json.dumps(record, ensure_ascii=rng.random() < 0.5) for record in records]
    valid = '{"user_id": "ann", "parent_asin": "new", "asin": "A", "rating": 4e0}'
    nested = '{"reply": {"user_id": "ann", "rating": 1}, "User_id": "ann", "parent_asin": "A", "rating": 3}'
    malformed = [
        f"{valid} x",
        valid + valid,
        f"{valid},{valid}",
        f"[{valid}]",
        f"{valid}]",
        f'{valid},{{"_seal":1}}]',
    ]
    return [
        *lines,
        *lines[:15],
        f" {valid}\t",
        valid.replace("4e0", "3"),
        nested,
        *malformed,
        *MALFORMED_JSON,
    ]


def _make_meta_lines(rng: random.Random) -> list:
    details = [
        None,
        {},
        "x",
        [],
        {
            "color": None,
            "Color": "Red",
            "b ": 7,
            "a": True,
            "Rank": {"z": 1, "a": [1, "x"]},
        },
    ]
    records = [
        {
            "parent_asin": rng.choice([*PRODUCT_KEYS, *INVALID_KEYS, 7]),
            rng.choice(["title", "title", "Title"]): rng.choice(
                ["", " café ", None, 7]
            ),
            "average_rating": rng.choice([4, 4.7, "4.7", None]),
            "rating_number": rng.choice([0, 60, 60.0, "60", 10**30, None]),
            "price": rng.choice([19.99, 0, "007", "", None, True, [1]]),
            "images": rng.choice(
                [*IMAGES, "x", {"large": "a"}, [{"large": 7}, {"thumb": "t"}, "a", [1]]]
            ),
            "categories": rng.choice([*CATEGORIES, "Gear", {"a": 1}]),
            "details": rng.choice(details),
        }
        for _ in range(70)
    ]
    price_lines = [
        f'{{"parent_asin": "S", "title": "1.50 \\" 2", "price" : {n}}}'
        for n in ("12.50", "1E3", "-0.0")
    ]
    return [
        *map(json.dumps, records),
        *price_lines,
        '{"parent_asin": "A"} x',
        *MALFORMED_JSON,
    ]


def _make_id_lines() -> list[tuple]:
    def quote_csv_field(key: str) -> str:
        return '"' + key.replace('"', '""') + '"'

    edge_cases = [
        None,
        "",
        ",",
        ",1",
        '"",1',
        "x",
        "x,1,2",
        'x"y,1',
        '"x"y,1',
        '"x,1',
        "x,",
        "x,7.0",
        "x,n/a",
        "x,٧",
    ]
    edge_cases += [
        f"x,{2**63}",
        f"low,{-(2**63)}",
        "p, 70 ",
        "p,+70",
        "p,0070",
        'p,"70"',
        "q,71",
        "r,71",
        "s,72",
        "s,73",
    ]
    edge_cases += ['"user_id",num', "x,\t7", "z,00000000000000000000074"]
    users = [f"{quote_csv_field(key)},{num}" for key, num in zip(USER_KEYS, USER_NUMS)]
    products = [f"{key},{num}" for key, num in zip(PRODUCT_KEYS, PRODUCT_NUMS)]
    return [
        ("user", line)
        for line in [
            "user_id,num",
            *users,
            *users[:3],
            "u1,1",
            *edge_cases,
            "parent_asin,num",
        ]
    ] + [
        ("product", line) for line in ["parent_asin,num", *products, "A,2", *edge_cases]
    ]


def _make_vectors(rng: random.Random, ids: list[int]) -> list[tuple]:
    vectors = [[rng.uniform(-1, 2) for _ in range(3)] for _ in ids]
    vectors[1] = vectors[7] = [0.0, 0.0, -0.0]
    vectors[2] = vectors[3] = vectors[9]
    vectors[4] = [2 * value for value in vectors[9]]
    return list(zip(ids, vectors))


def _make_served_recommendations(rng: random.Random) -> list[tuple]:
    candidates = [*PRODUCT_NUMS, *[PRODUCT_NUMS[0]] * 9, None, 999]
    entries = [
        (user, slot, rng.choice(candidates), rng.choice([5.5, 4.0, None, NAN]))
        for user in [*USER_NUMS[:22], 888]
        for slot in range(1, rng.choice([2, 11, 11]))
    ]
    return [*entries, *entries[:25], (USER_NUMS[22], 1, None, None)]


def _make_neighbours(rng: random.Random) -> list[tuple]:
    neighbours = [
        rng.choices([*PRODUCT_NUMS, None, 999], k=rng.choice([0, 1, 2, 3, 10]))
        for _ in PRODUCT_NUMS[4:]
    ]
    return list(zip([999, *PRODUCT_NUMS], [*neighbours, None, None]))


def _make_requests(rng: random.Random) -> list[tuple]:
    logins = [
        None,
        "",
        "0",
        " 7",
        "+7",
        "007",
        "-3",
        "7.0",
        "ann",
        "\t7",
        "7\n",
        "555",
        str(LARGE_INT),
        "9" * 22,
    ]
    names = [
        None,
        "",
        "ann",
        "ANN",
        "zed",
        "zed",
        "zed ",
        "～!",
        "\U0001f3b8!",
        "x" * 5000,
    ]
    start = datetime(2025, 3, 9, 1)
    requests = []
    for request_id in rng.sample(range(10_000), 600):
        route = rng.choice(
            [
                "login",
                "signup",
                "index",
                "index",
                "product",
                "product",
                "product",
                "rate",
            ]
        )
        requested_at = start + timedelta(
            days=rng.choice([0, 0, 7]), minutes=rng.choice([0, 15, 30, 45, 60, 90])
        )
        requested_at += timedelta(microseconds=rng.choice([0, 0, 1]))
        user = (
            None
            if route in ("login", "signup")
            else rng.choice([*USER_NUMS[:8], *USER_NUMS[24:33], None, 888])
        )
        name = {"login": rng.choice(logins), "signup": rng.choice(names)}.get(route)
        product = (
            rng.choice(["A"] * 9 + PRODUCT_KEYS + INVALID_KEYS)
            if route in ("product", "rate")
            else None
        )
        stars = (
            rng.choice([*"1234512345", "4.5", "five", " 5", "", None])
            if route == "rate"
            else None
        )
        requests.append((request_id, requested_at, route, user, name, product, stars))
    latest = max(request[1] for request in requests)
    cutoff = latest - timedelta(days=7)
    requests.append((10_001, cutoff, "index", USER_NUMS[10], None, None, None))
    requests.append(
        (
            10_002,
            cutoff + timedelta(microseconds=1),
            "index",
            USER_NUMS[11],
            None,
            None,
            None,
        )
    )
    requests.append((10_003, TIMES[6], "rate", USER_NUMS[12], None, "P0", "1"))
    return requests + requests[:40]

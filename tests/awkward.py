"""Small synthetic datasets: one of mostly edge cases and one dense with co-moving objects."""

import math
import random
from datetime import date

from tests.builders import (
    NOT_MODIFIED_BODY,
    at,
    csv_payload,
    day,
    element,
    json_payload,
    listing,
    mean_motion_at_altitude,
    response,
    state,
    write_tables,
)

EDGE_CASE_IDS = [-7, 0, *range(1, 25), 2**62]
EDGE_CASE_NAMES = [
    "",
    " padded ",
    'say "hi", twice',
    "a|b",
    "two\nlines",
    "],[",
    "Ünï 星",
    "STARLINK-1",
]
DAY_OFFSETS = [0, 1, 2, 5, 6, 9, 10, 11, 15, 16, 17]


def _generate_element_rows(choice):
    rows = []
    for norad in EDGE_CASE_IDS[:-4] + EDGE_CASE_IDS[-2:]:
        height_km = choice([180, 240, 305, 550, 1990, 20200, 35786])
        # Skewed key: object 1 has more element sets than all others combined, many in one hour.
        for _ in range(400 if norad == 1 else choice([1, 2, 6, 12, 25])):
            epoch = at(
                choice(DAY_OFFSETS),
                seconds=choice([0, 59, 61, *range(100, 20_000, 97)]),
            )
            values = dict(
                mean_motion=choice(
                    [
                        0.0,
                        -15.0,
                        19.0,
                        *[mean_motion_at_altitude(height_km + choice([0, 1, -3]))] * 25,
                    ]
                ),
                eccentricity=choice([-0.01, 0.25, 1.0, 0.0, *[0.0002] * 20]),
                inclination=choice([181.0, 53.03, *[53.0] * 6]),
                ra_of_asc_node=float(choice(range(360))),
                object_name=choice([None, *EDGE_CASE_NAMES]),
                bstar=choice([0.0, 1.234567e-4, -2e-5]),
            )
            for delay in choice([[0], [0, 1], [-1, 2], [4], [0, 6]]):
                snapshot_at = at(
                    min((epoch - at()).days + delay, 17), hours=6, microseconds=250
                )
                group = choice(["active", "active", "stations", "Active"])
                rows.append(
                    element(norad, epoch, snapshot_at, **values, source_group=group)
                )
                values = values | {"object_name": "REVISED", "inclination": 54.0}
    return list(
        {(r["norad_cat_id"], r["epoch"], r["snapshot_at"]): r for r in rows}.values()
    )


def _generate_catalogue_rows(choice):
    column_options = {
        "object_name": EDGE_CASE_NAMES,
        "object_id": [None, "", "1999", "1999-025A", "1999-025BC", "2020-001A"],
        "object_type": [None, "", "pay", "PAY", "DEB", "DEB", "DEB", "R/B", "UNK"],
        "ops_status_code": [None, "+", "-", "D"],
        "owner": [None, "+", "AAA", "aaa", "ÄÖ", "UNKNOWN"],
        "launch_date": [None, date(1956, 1, 1), date(1999, 5, 10), day(12)],
        "decay_date": [
            None,
            None,
            None,
            None,
            None,
            date(1960, 1, 1),
            day(5),
            day(10),
            day(20),
        ],
        "perigee_km": [None, -20.0, 50.0, 249.0, 2000.0, 35000.0],
        "apogee_km": [None, -5.0, 50.0, 1999.0, 2000.0, 35586.0],
        "period_min": [None, 95.0, 1400.0, 1480.0],
        "rcs_m2": [None, 0.05, 0.1, 1.0],
        "orbit_center": [
            None,
            "EA",
            "1",
            "2",
            "03",
            "4",
            "5",
            "6",
            "99",
            " 7",
            "9" * 19,
        ],
    }
    snapshot_times = [at(offset) for offset in DAY_OFFSETS] + [
        at(6, hours=9),
        at(11, microseconds=-1),
    ]
    rows = []
    for norad in EDGE_CASE_IDS[:-2] + EDGE_CASE_IDS[-1:]:
        values = {name: choice(options) for name, options in column_options.items()}
        for snapshot_at in sorted(snapshot_times):
            changed_column = choice(list(column_options))
            values = values | {changed_column: choice(column_options[changed_column])}
            rows += [listing(norad, snapshot_at, **values)] * choice([0, 1, 1, 1, 1])
    return rows


def _generate_state_rows(choice):
    rows, velocity, origin = [], None, None
    for index, norad in enumerate(EDGE_CASE_IDS):
        # In each group of four objects, the third is docked to the second and the fourth trails it.
        if index % 4 < 2:
            velocity = [choice(range(-70, 71)) / 10 + 0.013 * index for _ in range(3)]
            velocity[0] *= 40 if index == 5 else 1
            encounter_time_s = choice([-4.0, 31.0, 52.5])
            origin = [
                choice(range(-3, 4)) - rate * encounter_time_s for rate in velocity
            ]
        elif index % 4 == 3:
            origin = [origin[0] + 3.1, *origin[1:]]
        for step in range(6):
            position = [
                start + rate * 20 * step for start, rate in zip(origin, velocity)
            ]
            position[2] = choice([None, math.nan, math.inf, *[position[2] - 6750] * 60])
            error = choice([6, *[0] * 50])
            rows += [state(norad, step, position, velocity, error)] * choice(
                [0, *[1] * 30]
            )
    return rows


def _generate_response_rows():
    valid_payload = json_payload(
        element(1, at(18)), element(1, at(18)), element(77, at(18))
    )
    return [
        response(valid_payload, fetched=at(18)),
        response(valid_payload[:-9], fetched=at(18.25)),
        response(NOT_MODIFIED_BODY, fetched=at(18.5), status=403),
        response(None, "stations", at(18.5), status=None),
        response(b"[]", "a/b=c", at(19)),
        response(valid_payload, source="other"),
        response(csv_payload(listing(1)), "satcat", at(17.5), "satcat"),
        response(csv_payload(listing(1), listing(77)), "satcat", at(18.5), "satcat"),
    ]


def write_edge_case_tables(folder, seed=7):
    choice = random.Random(seed).choice
    tables = {
        "gp_snapshots": _generate_element_rows(choice),
        "satcat_snapshots": _generate_catalogue_rows(choice),
        "state_vectors": _generate_state_rows(choice),
        "download_responses": _generate_response_rows(),
    }
    files = [
        dict(
            file_path=f"{source}/{snapshot_at}/{delay}",
            source=source,
            name=source,
            snapshot_at=snapshot_at,
        )
        | {"landed_at": snapshot_at + (at(delay) - at())}
        for source in ("gp", "satcat")
        for snapshot_at in sorted(
            {row["snapshot_at"] for row in tables[f"{source}_snapshots"]}
        )
        for delay in choice([[], [0], [0], [0.5], [3], [0, 3]])
    ]
    tables_with_duplicates = {name: rows + rows[::23] for name, rows in tables.items()}
    return write_tables(folder, **tables_with_duplicates, snapshot_files=files)


def write_co_moving_tables(folder):
    """Write input tables with state vectors for clusters of co-moving objects.

    Two clusters fly in formation and a third passes them. One object switches clusters, and a
    chain of objects trails the formation.
    """
    rng, rows = random.Random(5), []

    def add_states(norad_ids, offset_km, sample_rate, speed=7.5, steps=range(6)):
        for norad in norad_ids:
            sampled_steps = (step for step in steps if rng.random() < sample_rate)
            rows.extend(
                state(norad, step, (7000.0 + offset_km, 0, 0), (0, speed, 0))
                for step in sampled_steps
            )

    add_states(range(0, 240, 3), 0, 0.5)
    add_states(range(1, 240, 3), 3, 0.4)
    add_states(range(2, 120, 3), 1, 0.7, speed=-7.5, steps=range(1, 5))
    add_states([500], 0, 1, steps=[0, 1])
    add_states([500], 1, 1, speed=-7.5, steps=[3, 4])
    for index in range(4):
        add_states([600 + index], 7 + 4 * index, 0.8)
    return write_tables(folder, state_vectors=rows + rows[::7])

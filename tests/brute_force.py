"""Brute-force reference implementations of jobs with no SQL equivalent.

They process one payload or one pair at a time, favouring clarity over speed.
"""

import csv
import io
import json
import re
from datetime import UTC, date, datetime, timedelta

import numpy as np

from skyledger import schemas
from skyledger.operators.elements import to_observations
from skyledger.sources import tables
from tests.builders import CSV_HEADER, listing


class PayloadRejectedError(Exception):
    """Raised with a payload's rejection reason and the position of the bad record, if any."""


def _typed(value, data_type):
    if data_type == "timestamp":
        if not re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?", value):
            raise ValueError(value)
        return datetime.fromisoformat(value).replace(tzinfo=UTC)
    if data_type == "date":
        return date.fromisoformat(
            value if re.fullmatch(r"\d{4}-\d\d-\d\d", value) else ""
        )
    return {"bigint": int, "double": float, "string": lambda text: text}[data_type](
        value
    )


def _convert_records(items, convert, first_position):
    for position, item in enumerate(items, first_position):
        try:
            yield position, convert(item)
        except (LookupError, TypeError, ValueError):
            raise PayloadRejectedError("bad_record", position) from None


def _parse_json_records(text):
    try:
        items = json.loads(text)
    except ValueError:
        raise PayloadRejectedError("invalid_json", None) from None
    field_types = {
        field.name: field.dataType.simpleString() for field in schemas.ELEMENTS
    }
    return _convert_records(
        items,
        lambda item: {k: _typed(item[k.upper()], v) for k, v in field_types.items()},
        0,
    )


def _parse_csv_records(text):
    header, *lines = filter(None, csv.reader(io.StringIO(text, newline="")))
    header_by_field = dict(zip(listing(0), CSV_HEADER.split(","), strict=False))
    if not set(header_by_field.values()) <= set(header):
        raise PayloadRejectedError("missing_columns", None)

    def parse_row(cells):
        record = {}
        for field in schemas.CATALOGUE:
            cell = cells[header.index(header_by_field[field.name])].strip()
            should_cast = cell or field.name in ("norad_cat_id", "object_name")
            record[field.name] = (
                _typed(cell, field.dataType.simpleString()) if should_cast else None
            )
        return record

    return _convert_records(lines, parse_row, 2)


def is_usable(response):
    body = response["content"] or b""
    has_valid_prefix = {
        "gp": body.lstrip()[:1] == b"[",
        "satcat": body.startswith(b"OBJECT_NAME,"),
    }
    return response["status"] == 200 and has_valid_prefix.get(response["source"], False)


def parse_responses(responses):
    """Parse captured responses into element rows, catalogue rows and rejections."""
    rows, rejections = {"gp": [], "satcat": []}, []
    usable = {
        (r["source"], r["name"], r["fetched_at"]): r for r in responses if is_usable(r)
    }
    for (source, name, fetched_at), response in usable.items():
        download = {"source": source, "name": name, "fetched_at": fetched_at}
        parse, metadata = {
            "gp": (
                _parse_json_records,
                {"source_group": name, "snapshot_at": fetched_at},
            ),
            "satcat": (_parse_csv_records, {"snapshot_at": fetched_at, "name": name}),
        }[source]
        try:
            parsed = list(parse(response["content"].decode()))
        except UnicodeDecodeError:
            rejections.append(
                download | {"reason": "invalid_encoding", "position": None}
            )
        except PayloadRejectedError as error:
            rejections.append(
                download | {"reason": error.args[0], "position": error.args[1]}
            )
        else:
            rows[source] += [
                record | metadata | {"position": position}
                for position, record in parsed
            ]
    return rows["gp"], rows["satcat"], rejections


def flatten_scalars(value, path=""):
    """Flatten a JSON value into a set of (path, text, number) tuples, one per scalar."""
    if isinstance(value, dict):
        return {
            row
            for k, v in value.items()
            for row in flatten_scalars(v, f"{path}.{k}".lstrip("."))
        }
    if isinstance(value, list):
        return {
            row
            for i, item in enumerate(value)
            for row in flatten_scalars(item, f"{path}[{i}]")
        }
    return {
        (
            (path, None, float(value))
            if isinstance(value, int | float)
            else (path, value, None)
        )
    }


def screen_all_pairs(orbits, start, hours, screening):
    """Screen every pair at every step and return close approaches and the co-moving pair count."""
    half_step = screening.step_s / 2
    seconds = np.arange(int(hours * 3600 / screening.step_s) + 1) * screening.step_s
    first, second = np.triu_indices(len(orbits.ids), 1)
    encounters, co_moving_pairs = {}, set()
    for time, states in zip(
        seconds, orbits.states(start, seconds).swapaxes(0, 1), strict=True
    ):
        offset = states[second, :3] - states[first, :3]
        candidates = np.flatnonzero(
            np.linalg.norm(offset, axis=1) <= screening.search_km
        )
        for a, b in zip(first[candidates], second[candidates], strict=True):
            rel_position, rel_velocity = np.split(states[b] - states[a], 2)
            speed, pair = np.linalg.norm(rel_velocity), (orbits.ids[a], orbits.ids[b])
            is_co_moving = speed < screening.co_moving_kms
            tca_offset = (
                0
                if is_co_moving
                else np.clip(
                    -rel_position @ rel_velocity / speed**2, -half_step, half_step
                )
            )
            if (
                miss_km := np.linalg.norm(rel_position + rel_velocity * tca_offset)
            ) < screening.threshold_km:
                encounters.setdefault(pair, []).append(
                    (miss_km, time + tca_offset, speed)
                )
                co_moving_pairs |= {pair} if is_co_moving else set()
    closest = {
        pair: min(samples)
        for pair, samples in encounters.items()
        if pair not in co_moving_pairs
    }
    approaches = {
        pair: (start + timedelta(seconds=time), miss_km, speed)
        for pair, (miss_km, time, speed) in closest.items()
    }
    return approaches, len(co_moving_pairs)

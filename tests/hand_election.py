"""A hand-sized election (made up for the tests) with known results.

Parties Alpha, Beta, Gamma, Delta; four constituencies, two sharing the name
Riverside in different states; candidate c9 has no party and K4 nobody.
Votes arrive in three batches with a duplicate, a late vote, an unknown
candidate, a message that is not JSON and a vote without a voter id.
"""

from __future__ import annotations

import json
import os
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from ballotbox import schemas

T0 = 1_700_000_000

PARTIES = [("A", "Alpha"), ("B", "Beta"), ("G", "Gamma"), ("D", "Delta")]
CONSTITUENCIES = [("K1", "Riverside", "North"), ("K2", "Hilltop", "North"),
                  ("K3", "Riverside", "South"), ("K4", "Lakeside", "South")]
CANDIDATES = [
    ("c1", "c1", "male", 40, None, "A", "K1"), ("c2", "c2", "female", 41, None, "B", "K1"),
    ("c3", "c3", "others", 42, None, "G", "K1"), ("c4", "c4", "male", 43, None, "A", "K2"),
    ("c5", "c5", "female", 44, None, "B", "K2"), ("c6", "c6", "male", 45, None, "B", "K2"),
    ("c7", "c7", "female", 46, None, "G", "K3"), ("c8", "c8", "male", 47, None, "D", "K3"),
    ("c9", "c9", "female", 48, None, None, "K3"),
]
# (batch, voter, constituency, candidate, offset from T0); None voter = no voter id;
# the row with candidate "not json" is written as a value that is not JSON.
VOTES = [
    (0, "v01", "K1", "c1", 0), (0, "v02", "K1", "c1", 1), (0, "v03", "K1", "c1", 2),
    (0, "v04", "K1", "c2", 3), (0, "v05", "K2", "c4", 4), (0, "v06", "K2", "c5", 5),
    (0, "v07", "K3", "c7", 6),
    (1, "v08", "K1", "c3", 600), (1, "v09", "K2", "c6", 601), (1, "v10", "K3", "c7", 602),
    (1, "v10", "K3", "c7", 602), (1, "v11", "K3", "c9", 603), (1, "v12", "K1", "cX", 604),
    (1, None, None, "not json", None),
    (2, "v13", "K1", "c2", -3600), (2, "v14", "K3", "c7", 700), (2, None, "K2", "c4", 701),
]
ARRIVAL = {0: T0 + 10, 1: T0 + 610, 2: T0 + 710}


def create_tables(spark):
    return {
        "parties": spark.createDataFrame(PARTIES, schemas.PARTIES),
        "constituencies": spark.createDataFrame(CONSTITUENCIES, schemas.CONSTITUENCIES),
        "candidates": spark.createDataFrame(CANDIDATES, schemas.CANDIDATES),
    }


def vote_value(voter, constituency, candidate, offset) -> bytes:
    if candidate == "not json":
        return b"not json"
    event = {"id": voter, "name": voter, "gender": "male", "age": 30, "city": "X",
             "state": "Postal", "pincode": "123456", "phone_number": "0123456789",
             "constituency_id": constituency, "candidate_id": candidate,
             "voted_time": T0 + offset}
    return json.dumps(event).encode()


def message_rows(batch: int, start_offset: int = 0) -> list[dict]:
    rows = []
    for i, (b, voter, cons, cand, off) in enumerate(v for v in VOTES if v[0] == batch):
        rows.append({"key": voter.encode() if voter else None,
                     "value": vote_value(voter, cons, cand, off), "topic": "votes",
                     "partition": 0, "offset": start_offset + i,
                     "timestamp": datetime.fromtimestamp(ARRIVAL[b] + i / 1000, timezone.utc),
                     "timestamp_type": 0})
    return rows


MESSAGE_ARROW = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                           ("partition", pa.int32()), ("offset", pa.int64()),
                           ("timestamp", pa.timestamp("us", tz="UTC")),
                           ("timestamp_type", pa.int32())])


def write_messages(folder: str, name: str, rows: list[dict]) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"{name}.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema=MESSAGE_ARROW), path)
    return path


def write_vote_batch(folder: str, batch: int) -> str:
    offsets = {0: 0, 1: 100, 2: 200}
    return write_messages(folder, f"votes-{batch}", message_rows(batch, offsets[batch]))


def tally_message(constituency, candidate, count, party, cname, state, partition, offset, ts,
                  value=None) -> dict:
    body = value if value is not None else json.dumps(
        {"constituency_id": constituency, "candidate_id": candidate, "vote_count": count,
         "party_name": party, "constituency_name": cname, "candidate_name": candidate,
         "state": state}).encode()
    return {"key": None, "value": body, "topic": "tallies", "partition": partition,
            "offset": offset, "timestamp": datetime.fromtimestamp(T0 + ts, timezone.utc),
            "timestamp_type": 0}

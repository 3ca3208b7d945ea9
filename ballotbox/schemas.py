"""Declared schemas of the election tables, messages and derived relations.

Every read declares its schema; nothing is inferred.
"""

from pyspark.sql.types import (ArrayType, BinaryType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _fields(spec: str) -> StructType:
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(StructField(name, {"string": StringType(), "int": IntegerType(),
                                         "bigint": LongType(), "binary": BinaryType(),
                                         "timestamp": TimestampType()}[kind], True))
    return StructType(fields)


PARTIES = _fields("id string, name string")
CONSTITUENCIES = _fields("id string, name string, state string")
CANDIDATES = _fields("id string, name string, gender string, age int, photo_url string, "
                     "party_id string, constituency_id string")
VOTERS = _fields("id string, name string, gender string, age int, city string, state string, "
                 "pincode string, phone_number string, constituency_id string")
# The vote ledger. Epoch seconds are widened to 64 bits so times after 2038 stay valid.
VOTES = _fields("voter_id string, candidate_id string, voting_time bigint")

# One vote as published on the vote topic: the voter's columns plus the choice.
VOTE_EVENT = _fields("id string, name string, gender string, age int, city string, state string, "
                     "pincode string, phone_number string, constituency_id string, "
                     "candidate_id string, voted_time bigint")
VOTE_EVENT_FIELDS = [f.name for f in VOTE_EVENT.fields]

# One changelog row: a candidate's cumulative count with display names.
TALLY_ROW = _fields("constituency_id string, candidate_id string, vote_count bigint, "
                    "party_name string, constituency_name string, candidate_name string, "
                    "state string")
TALLY_FIELDS = [f.name for f in TALLY_ROW.fields]

# The same with the place of its message in the changelog, as held between merges.
HELD_TALLY_ROW = StructType([*TALLY_ROW.fields, *_fields("timestamp timestamp, partition int, offset bigint").fields])

# Votes polled per constituency, as the live turnout count publishes it.
VOTES_POLLED = _fields("constituency_id string, votes_polled bigint")

# A message log in the shape a Kafka source yields.
MESSAGE = _fields("key binary, value binary, topic string, partition int, offset bigint, "
                  "timestamp timestamp, timestamp_type int")

# Changelog messages as the live count publishes them.
PUBLISHED = _fields("value string")
# A message as a job publishes it; the topic adds the rest.
KEYED_MESSAGE = _fields("key string, value string")

# Rows that a load rejected, with the rule they break and how many copies there were.
QUARANTINE = _fields("table_name string, id string, rule string, rows bigint")

REJECTED_REGISTRANT = _fields("request_id string, position int, rule string")

_PERSON = StructType([
    StructField("name", _fields("title string, first string, last string")),
    StructField("gender", StringType()),
    StructField("dob", _fields("date string, age int")),
    StructField("picture", _fields("large string")),
    StructField("location", _fields("city string, state string, postcode string")),
    StructField("phone", StringType()),
])
PERSON_DOCUMENT = StructType([
    StructField("request_id", StringType()),
    StructField("constituency_id", StringType()),
    StructField("fetched_at", TimestampType()),
    StructField("status", IntegerType()),
    StructField("results", ArrayType(_PERSON)),
])

TABLES = {
    "parties": PARTIES,
    "constituencies": CONSTITUENCIES,
    "candidates": CANDIDATES,
    "voters": VOTERS,
    "votes": VOTES,
    "vote_messages": MESSAGE,
    "tally_messages": MESSAGE,
    "person_documents": PERSON_DOCUMENT,
}

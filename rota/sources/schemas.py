"""Declared schemas of the store tables and the command feeds.

Identifiers are 64-bit, day counts 32-bit, times are wall-clock timestamps
without a zone. Length limits are the store's column limits in characters.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_D = T.DateType()
_B = T.BooleanType()
_TS = T.TimestampNTZType()


def _schema(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, T.StructType] = {
    # store tables
    "accounts": _schema(("id", _L), ("created_at", _TS)),
    "bootstrap_keys": _schema(("key", _S), ("account_id", _L), ("consumed_at", _TS)),
    "email_password_logins": _schema(("account_id", _L), ("email", _S), ("password_hash", _S)),
    "sessions": _schema(
        ("id", _L), ("account_id", _L), ("session_token", _S),
        ("created_at", _TS), ("expires_at", _TS), ("csrf_token", _S),
    ),
    "upkeep_items": _schema(
        ("id", _L), ("account_id", _L), ("description", _S), ("cooldown_days", _I), ("due", _D),
    ),
    # raw request log
    "request_log": _schema(
        ("seq", _L), ("ts", _TS), ("method", _S), ("path", _S), ("session_token", _S), ("body", _S),
    ),
    # request log with what the bodies can't show: verdicts, hashes, keys, and the new tokens and ids
    "replay_log": _schema(
        ("seq", _L), ("ts", _TS), ("method", _S), ("path", _S), ("session_token", _S), ("body", _S),
        ("confirm_ok", _B), ("password_ok", _B), ("password_hash", _S), ("configured_key", _S),
        ("new_session_token", _S), ("new_csrf_token", _S), ("new_item_id", _L), ("new_account_id", _L),
    ),
    # typed command feeds
    "item_creates": _schema(("seq", _L), ("ts", _TS), ("account_id", _L), ("title", _S), ("cooldown", _S)),
    "item_commands": _schema(
        ("seq", _L), ("ts", _TS), ("id", _L), ("account_id", _L), ("op", _S), ("due_date", _D),
    ),
    "login_attempts": _schema(
        ("seq", _L), ("ts", _TS), ("email", _S), ("password_ok", _B),
        ("session_token", _S), ("csrf_token", _S),
    ),
    "login_adds": _schema(
        ("seq", _L), ("ts", _TS), ("account_id", _L), ("email", _S), ("password_hash", _S),
    ),
    "password_changes": _schema(
        ("seq", _L), ("ts", _TS), ("account_id", _L), ("confirm_ok", _B),
        ("password_ok", _B), ("new_password_hash", _S),
    ),
    "bootstrap_attempts": _schema(
        ("seq", _L), ("ts", _TS), ("configured_key", _S), ("key", _S),
        ("session_token", _S), ("csrf_token", _S),
    ),
}

STORE_TABLES = ("accounts", "bootstrap_keys", "email_password_logins", "sessions", "upkeep_items")
FEEDS = (
    "item_creates", "item_commands", "login_attempts", "login_adds",
    "password_changes", "bootstrap_attempts",
)

# Columns that may hold nulls in the store; every other store column is NOT NULL.
NULLABLE = {
    ("accounts", "created_at"),
    ("bootstrap_keys", "consumed_at"),
    ("sessions", "created_at"),
}

# Character limits of the store's text columns.
LENGTH_LIMITS = {
    ("bootstrap_keys", "key"): 44,
    ("email_password_logins", "email"): 255,
    ("email_password_logins", "password_hash"): 100,
    ("sessions", "session_token"): 44,
    ("sessions", "csrf_token"): 24,
    ("upkeep_items", "description"): 255,
}

# Primary and unique keys of the store.
UNIQUE_KEYS = (
    ("accounts", "id"),
    ("bootstrap_keys", "key"),
    ("email_password_logins", "account_id"),
    ("email_password_logins", "email"),
    ("sessions", "id"),
    ("upkeep_items", "id"),
)

# Tables whose account_id refers to accounts.id.
ACCOUNT_REFERENCES = ("bootstrap_keys", "email_password_logins", "sessions", "upkeep_items")

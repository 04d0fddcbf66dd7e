"""The token audit equals a plain-Python check of every recorded current-user call."""

import base64
import hashlib
import hmac
import json
import math
import os
import re

import pytest
from chatlake.plans.accounts import TOKEN_SECRET
from chatlake.plans.catalog import JOBS
from tests.compare import duck_connection
from tests.rows import table


def _b64(part: str) -> bytes:
    return base64.urlsafe_b64decode(part + "=" * (-len(part) % 4))


def _reason(token, ts_seconds, user_ids, secret=TOKEN_SECRET):
    if token is None or token == "":
        return "missing"
    parts = token.split(".")
    if len(parts) != 3 or not all(re.fullmatch(r"[A-Za-z0-9_-]+", p) for p in parts):
        return "invalid"
    try:
        header = json.loads(_b64(parts[0]).decode("utf-8"))
        payload = json.loads(_b64(parts[1]).decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return "invalid"
    if not isinstance(header, dict) or header.get("alg") != "HS256" or not isinstance(payload, dict):
        return "invalid"
    mac = hmac.new(secret.encode(), f"{parts[0]}.{parts[1]}".encode(), hashlib.sha256).digest()
    if base64.urlsafe_b64encode(mac).rstrip(b"=").decode() != parts[2]:
        return "invalid"
    exp = payload.get("exp", math.inf)
    if not isinstance(exp, (int, float)) or isinstance(exp, bool):
        return "invalid"
    if ts_seconds >= exp:
        return "expired"
    claim = payload.get("id")
    if claim is None or claim == "":
        return "no_id"
    if str(claim) not in user_ids:
        return "unknown_user"
    return "ok"


@pytest.mark.parametrize("which", ["sf0.01", "sf0.1", "odd"])
def test_token_audit_matches_model(spark, data_root, which):
    path = os.path.join(data_root, which)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), which)
    con = duck_connection(path)
    user_ids = {r[0] for r in con.sql("SELECT DISTINCT id FROM users WHERE id IS NOT NULL").fetchall()}
    calls = con.sql("""SELECT seq, any_value("authorization"), any_value(epoch_us(ts)) FROM api_calls
                       WHERE route = '/api/users/me' GROUP BY seq""").fetchall()
    want = {seq: _reason(tok, math.floor(us / 1_000_000), user_ids) for seq, tok, us in calls}
    got = {r.seq: r.reason for r in JOBS["audit_tokens"](spark, path).collect()}
    diff = {s: (got.get(s), want[s]) for s in want if got.get(s) != want[s]}
    assert not diff and len(got) == len(want), list(diff.items())[:10]


def made_up_token(**claims):
    """A token signed like the recorded ones."""
    part = lambda data: base64.urlsafe_b64encode(data).rstrip(b"=").decode()
    signed = f'{part(json.dumps({"alg": "HS256"}).encode())}.{part(json.dumps(claims).encode())}'
    return f"{signed}.{part(hmac.new(TOKEN_SECRET.encode(), signed.encode(), hashlib.sha256).digest())}"

"""Checks of recorded HS256 session tokens.

Splitting, base64url decoding and JSON parsing use built-in expressions. Only the
HMAC-SHA256 signature runs in Python, as an Arrow-batched pandas UDF using the standard
``hmac`` module: building HMAC from nested ``sha2`` calls would put the padded secret
into the query plan text.
"""

from __future__ import annotations

import base64
import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Session tokens last two hours.
TOKEN_LIFETIME_SECONDS = 7200

# A token is three base64url parts joined by dots.
TOKEN_SHAPE = r"^[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\z"


def b64url_decode_text(part: Column) -> Column:
    """Decode unpadded base64url text to a UTF-8 string, NULL when it is not base64."""
    std = F.translate(part, "-_", "+/")
    return F.try_to_binary(std, F.lit("base64")).cast("string")


def hs256_signer(secret: str):
    """A pandas UDF computing the base64url HMAC-SHA256 of each signing input under ``secret``."""
    key = secret.encode("utf-8")

    @F.pandas_udf(T.StringType())
    def sign(signing_input: pd.Series) -> pd.Series:
        def one(s):
            if s is None:
                return None
            mac = hmac.new(key, s.encode("utf-8"), hashlib.sha256).digest()
            return base64.urlsafe_b64encode(mac).rstrip(b"=").decode("ascii")

        return signing_input.map(one)

    return sign


def sign_hs256(payload_json: str, secret: str, header_json: str = '{"alg":"HS256","typ":"JWT"}') -> str:
    """Build one HS256 token in plain Python (used to make test inputs)."""
    def enc(b: bytes) -> str:
        return base64.urlsafe_b64encode(b).rstrip(b"=").decode("ascii")

    head = enc(header_json.encode("utf-8")) + "." + enc(payload_json.encode("utf-8"))
    mac = hmac.new(secret.encode("utf-8"), head.encode("ascii"), hashlib.sha256).digest()
    return head + "." + enc(mac)

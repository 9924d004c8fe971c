"""Render typed rows back into the raw line formats the parsers read."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def request_line(ms: Column, event: Column, req_uri: Column, ip: Column, user_id: Column) -> Column:
    """``<ms>,event:<event>,requestUri:<uri>,ip:<ip>,userId:<user_id>``; null if any part is null."""
    return F.concat(
        ms.cast("string"),
        F.lit(",event:"),
        event,
        F.lit(",requestUri:"),
        req_uri,
        F.lit(",ip:"),
        ip,
        F.lit(",userId:"),
        user_id.cast("string"),
    )


def login_line(ms: Column, ip: Column, user_id: Column, outcome: Column) -> Column:
    """``<ms>,event:login,requestUri:/login,ip:<ip>,username:<user_id>,<outcome>``."""
    return F.concat(
        ms.cast("string"),
        F.lit(",event:login,requestUri:/login,ip:"),
        ip,
        F.lit(",username:"),
        user_id.cast("string"),
        F.lit(","),
        outcome,
    )

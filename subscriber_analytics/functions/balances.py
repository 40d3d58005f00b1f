"""Unpacking the ``balances_info`` text of a data charging record.

The text is a packed list ``[account~kind~amount][account~kind~amount]...``.
Six accounts matter. The scan runs left to right; repeated accounts add up; an
unlisted account is skipped unread; a listed account whose amount is missing or
not a decimal number stops the scan, keeping what was added before it.

Everything here is a Spark higher-order function over the split text, so the
work stays in the JVM and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import DECIMAL_TEXT, strip_control

# Balance account id -> output column, in the order the totals are written.
BALANCE_ACCOUNTS: dict[str, str] = {
    "1": "core_balance",
    "2": "voice_and_sms_on_net",
    "162": "on_net_credit",
    "4": "sms_on_net_currency",
    "142": "data_currency",
    "62": "voice_on_net_seconds",
}

BALANCE_COLUMNS = list(BALANCE_ACCOUNTS.values())


def balance_entries(balances: Column, accounts: dict[str, str] = BALANCE_ACCOUNTS) -> Column:
    """Array of structs (account, listed, valid, amount, nonempty), one per ']' piece; ``accounts`` are the listed ones.

    The work is split over successive ``transform`` steps so that each piece is
    stripped and split once; a single lambda would repeat those per field.
    """
    pieces = F.transform(F.split(F.coalesce(balances, F.lit("")), r"\]"), lambda p: strip_control(p))
    split = F.transform(pieces, lambda s: F.struct(F.split(s, "~").alias("parts"), (F.length(s) > 0).alias("nonempty")))
    fields = F.transform(
        split,
        lambda x: F.struct(
            F.replace(strip_control(F.get(x["parts"], 0)), F.lit("["), F.lit("")).alias("account"),
            strip_control(F.get(x["parts"], 2)).alias("amount_text"),
            x["nonempty"].alias("nonempty"),
        ),
    )
    checked = F.transform(
        fields,
        lambda x: F.struct(
            x["account"].alias("account"),
            F.coalesce(x["account"].isin(*accounts), F.lit(False)).alias("listed"),
            F.coalesce(x["amount_text"].rlike(DECIMAL_TEXT), F.lit(False)).alias("valid"),
            x["amount_text"].alias("amount_text"),
            x["nonempty"].alias("nonempty"),
        ),
    )
    return F.transform(
        checked,
        lambda x: F.struct(
            x["account"].alias("account"),
            x["listed"].alias("listed"),
            x["valid"].alias("valid"),
            F.when(x["valid"], x["amount_text"].try_cast("double")).alias("amount"),
            x["nonempty"].alias("nonempty"),
        ),
    )


def balance_scan(balances: Column, accounts: dict[str, str] = BALANCE_ACCOUNTS) -> Column:
    """One left-to-right fold giving a struct of one total per listed account (doubles from 0),
    ``stopped`` and ``lost_entries``. ``accounts`` maps account ids to the names of their totals.

    ``stopped`` is true when a listed account had an unreadable amount;
    ``lost_entries`` counts the non-empty pieces after the one that stopped the
    scan. The result is a single ``aggregate`` expression: select it once as a
    column and read its fields from that column, so that it runs once per row.
    """
    tagged = balance_entries(balances, accounts)
    init = F.struct(
        *[F.lit(0.0).alias(name) for name in accounts.values()],
        F.lit(False).alias("stopped"),
        F.lit(0).alias("lost_entries"),
    )

    def step(acc: Column, x: Column) -> Column:
        running = ~acc["stopped"]
        add = running & x["listed"] & x["valid"]
        return F.struct(
            *[
                (acc[name] + F.when(add & (x["account"] == account), x["amount"]).otherwise(F.lit(0.0))).alias(name)
                for account, name in accounts.items()
            ],
            (acc["stopped"] | (x["listed"] & ~x["valid"])).alias("stopped"),
            (acc["lost_entries"] + F.when(acc["stopped"] & x["nonempty"], 1).otherwise(0)).alias("lost_entries"),
        )

    return F.aggregate(tagged, init, step)

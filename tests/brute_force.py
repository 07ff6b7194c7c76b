"""A row-at-a-time customer load, batch after batch, written from the rules alone.

It is deliberately naive (plain Python over collected rows) and serves only
as an independent statement of the expected result for small tables.
"""

from __future__ import annotations

import datetime as dt
import re

ADDRESS = re.compile(
    r"\A([^\n]*)\n([^\n]*)\n([^\n,]*),[ \t\r\f\x0B]*([^ \t\r\f\x0B\n,]+)[ \t\r\f\x0B]+([^ \t\r\f\x0B\n,]+)[ \t\r\f\x0B]*\Z"
)
PARTS = ("name", "street_number", "city", "state", "zip")
ATTRS = (
    "name",
    "user_id",
    "password",
    "email",
    "referral_type",
    "sex",
    "date_of_birth",
    "loyalty_number",
    "credit_card_number",
    "is_preferred",
    "is_active",
)
OPEN_END = dt.date(2099, 12, 31)


def decode(code):
    if code is None:
        return None
    c = code.strip(" \t\n\r\f\x0b").upper()
    return {"OA": "Online Advertising", "AM": "Affiliate Marketing", "": "None"}.get(c, "Unknown")


def parse(text):
    if text is None:
        return None
    m = ADDRESS.match(text)
    return dict(zip(PARTS, m.groups())) if m else None


def _day(ts):
    return ts.date() if ts is not None else None


def _latest(rows, *fields):
    def rank(r):
        return tuple((r[f] is not None, r[f] if r[f] is not None else 0) for f in fields)

    best = None
    for r in rows:
        if best is None or rank(r) > rank(best):
            best = r
    return best


def load(customers, addresses, through=None):
    batches = sorted({r["batch_id"] for r in customers} | {r["batch_id"] for r in addresses})
    if through is not None:
        batches = [b for b in batches if b <= through]
    dim = {}
    next_key = 1
    for b in batches:
        crow = {}
        for r in customers:
            if r["batch_id"] == b and r["customer_id"] is not None:
                crow.setdefault(r["customer_id"], []).append(r)
        crow = {k: _latest(v, "customer_updated_at") for k, v in crow.items()}
        roles = {}
        for r in addresses:
            if r["batch_id"] == b and r["customer_id"] is not None and r["customer_address_type"] in ("B", "S"):
                roles.setdefault((r["customer_id"], r["customer_address_type"]), []).append(r)
        parts = {}
        for (k, t), rows in roles.items():
            chosen = _latest(rows, "customer_address_updated_at", "customer_address_id")
            p = parse(chosen["customer_address"])
            if p is not None:
                parts.setdefault(k, {})[t] = (p, chosen["customer_address_updated_at"])
        for k in sorted(k for k in crow if k not in dim):
            dim[k] = {"surrogate_key": next_key, "_new": True}
            next_key += 1
        for k in sorted(set(crow) | set(parts)):
            if k not in dim:
                continue
            row = dim[k]
            c = crow.get(k)
            change = {a: None for a in ATTRS}
            if c is not None:
                for a in ATTRS:
                    change[a] = c[f"customer_{a}"]
                change["referral_type"] = decode(c["customer_referral_type"])
            stamps = [c["customer_updated_at"]] if c is not None else []
            for role, code in (("billing", "B"), ("shipping", "S")):
                got = parts.get(k, {}).get(code)
                for p in PARTS:
                    change[f"{role}_{p}"] = got[0][p] if got else None
                if got:
                    stamps.append(got[1])
            stamps = [s for s in stamps if s is not None]
            last_change = _day(max(stamps)) if stamps else None
            if row.pop("_new", False):
                row.update(change)
                for role in ("billing", "shipping"):
                    for p in PARTS:
                        if row[f"{role}_{p}"] is None:
                            row[f"{role}_{p}"] = "N/A"
                row.update(
                    customer_key=k,
                    effective_date=dt.date(2020, 10, 10),
                    expiration_date=OPEN_END,
                    is_current_row=True,
                    age_cohort="N/A",
                    activation_date=_day(c["customer_inserted_at"]),
                    start_date=_day(c["customer_inserted_at"]),
                    deactivation_date=OPEN_END,
                    last_update_date=last_change,
                )
                continue
            prior, incoming = row["is_active"], change["is_active"]
            if prior is False and incoming is True:
                row["activation_date"] = _day(c["customer_updated_at"])
                row["deactivation_date"] = OPEN_END
            elif prior is True and incoming is False:
                row["deactivation_date"] = _day(c["customer_updated_at"])
            for name, v in change.items():
                if v is not None:
                    row[name] = v
            if last_change is not None:
                row["last_update_date"] = last_change
    return list(dim.values())

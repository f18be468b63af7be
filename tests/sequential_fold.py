"""Plain-Python versions of the merges, applied one batch at a time.

They are slow and obviously sequential, which is the point: the Spark fold
must give the same rows.
"""

from __future__ import annotations

import datetime

OPEN = datetime.date(9999, 12, 31)
TRACKED = (1, 2, 3, 4, 5)  # name, address, phone, email, valid_from in a 7-tuple


def _plain_differs(o, x):
    return any(o[i] is not None and x[i] is not None and o[i] != x[i] for i in TRACKED)


def _safe_differs(o, x):
    return any(o[i] != x[i] for i in TRACKED)


def fold(dim_rows, batches, mode):
    """``dim_rows``: 7-tuples; ``batches``: list of lists of 7-tuples, in order."""
    out = [r for r in dim_rows if not (r[6] == OPEN and r[0] is not None)]
    state: dict = {}
    for r in dim_rows:
        if r[6] == OPEN and r[0] is not None:
            state.setdefault(r[0], []).append(r)
    for rows in batches:
        by_key: dict = {}
        for x in rows:
            x = x[:6] + (OPEN,)
            if x[0] is None:
                out.append(x)
            else:
                by_key.setdefault(x[0], []).append(x)
        for k, xs in by_key.items():
            xs = sorted(xs, key=lambda t: tuple((v is not None, v) for v in t))
            opened = state.get(k, [])
            if not opened:
                state[k] = list(xs)
                continue
            if mode == "close_only":
                kept = []
                for o in opened:
                    hits = [x for x in xs if _plain_differs(o, x)]
                    if hits:
                        out.append(o[:6] + (hits[0][5],))
                    else:
                        kept.append(o)
                state[k] = kept
            else:
                kept = [o for o in opened if any(not _safe_differs(o, x) for x in xs)]
                for o in opened:
                    if o not in kept or not any(not _safe_differs(o, x) for x in xs):
                        if not any(not _safe_differs(o, x) for x in xs):
                            out.append(o[:6] + (xs[0][5],))
                seen = []
                for x in xs:
                    if x not in seen and not any(not _safe_differs(o, x) for o in kept):
                        seen.append(x)
                state[k] = kept + seen
    for rows in state.values():
        out.extend(rows)
    return out


def change_log(listings):
    """``listings``: (customer_id, date_str, name, address, phone, email, valid_from_text)."""
    by_key: dict = {}
    for r in listings:
        if r[0] is not None:
            by_key.setdefault(r[0], {}).setdefault(r[1], []).append(r[2:])
    names = ["customer_name", "customer_address", "phone_number", "email", "valid_from"]
    out = []
    for k, batches in by_key.items():
        prev = None
        for b in sorted(batches):
            for x in batches[b]:
                if prev is None:
                    out.append((k, b, "first", ()))
                elif all(p != x for p in prev):
                    cols = tuple(n for i, n in enumerate(names) if any(p[i] != x[i] for p in prev))
                    out.append((k, b, "changed", cols))
            prev = batches[b]
    return out

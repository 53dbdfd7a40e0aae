"""A small, sequential, pure-Python model of the enrichment rules.

It replays samples and changes one record at a time in ``seq`` order, exactly
as a keyed stream processor would, and is used to check the distributed plans
on small inputs.
"""

from __future__ import annotations


def replay(samples, changes, key="id"):
    """samples: dicts with seq, key, ts_ms, ...; changes: dicts with seq, op, key, ...

    Returns {seq: result} for every distinct sample, where result holds
    matched, reason, inv (the change dict met), prev (the previous matched
    sample dict).
    """
    events = {}
    for c in changes:
        events.setdefault(c["seq"], ("c", c))
    for s in samples:
        events.setdefault(s["seq"], ("s", s))
    live, seen_upsert, prev = {}, set(), {}
    out = {}
    for seq in sorted(events):
        kind, rec = events[seq]
        k = rec[key]
        if kind == "c":
            op = rec["op"]
            if op in ("INSERT", "UPDATE_AFTER"):
                live[k] = rec
                seen_upsert.add(k)
            elif op == "DELETE":
                live[k] = None
        else:
            row = live.get(k)
            if row is not None:
                out[seq] = {"matched": True, "reason": None, "inv": row, "prev": prev.get(k)}
                prev[k] = rec
            else:
                out[seq] = {"matched": False, "reason": "deleted" if k in seen_upsert else "never",
                            "inv": None, "prev": None}
    return out

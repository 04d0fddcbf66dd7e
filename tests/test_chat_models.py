"""Unread counts and timelines equal plain-Python models on random chats with a hot chat,
repeated rows, deleted messages and pointers into other chats. All rows are made up."""

import datetime as dt
import random

from chatlake.operators.chat import conversation_timeline, unread_counts
from tests.rows import T0, table


def _data(seed):
    rnd = random.Random(seed)
    users = [f"u{i}" for i in range(12)]
    convs = ["hot"] + [f"c{i}" for i in range(6)]
    msgs = []
    for i in range(600):
        conv = "hot" if rnd.random() < 0.5 else rnd.choice(convs[1:])
        msgs.append({"id": f"m{i:04d}", "conversation_id": conv, "sender_id": rnd.choice(users),
                     "content": "x", "is_edited": False,
                     "is_deleted": rnd.choice([False, False, True, None]),
                     "created_at": T0 + dt.timedelta(minutes=rnd.randint(0, 300)), "updated_at": T0})
    msgs += rnd.sample(msgs, 40)  # exact repeats
    members = []
    for j in range(60):
        conv = rnd.choice(convs)
        ptr = rnd.choice([None, rnd.choice(msgs)["id"], "missing"])
        members.append({"id": f"mem{j}", "conversation_id": conv, "user_id": rnd.choice(users),
                        "last_read_message_id": ptr, "created_at": T0,
                        "updated_at": T0 + dt.timedelta(seconds=rnd.randint(0, 3))})
    return msgs, members


def _model_unread(msgs, members):
    distinct = {tuple(sorted(m.items())): m for m in msgs}.values()
    by_conv = {}
    for m in distinct:
        by_conv.setdefault(m["conversation_id"], []).append(m)
    latest = {}
    for r in members:
        key = (r["conversation_id"], r["user_id"])
        if key not in latest or (r["updated_at"], r["id"]) > (latest[key]["updated_at"], latest[key]["id"]):
            latest[key] = r
    out = {}
    for (conv, user), r in latest.items():
        rows = by_conv.get(conv, [])
        ptr = [m for m in rows if m["id"] == r["last_read_message_id"]]
        pos = min((m["created_at"], m["id"]) for m in ptr) if ptr else None
        out[(conv, user)] = sum(1 for m in rows if not m["is_deleted"] and m["sender_id"] != user
                                and (pos is None or (m["created_at"], m["id"]) > pos))
    return out


def test_unread_counts_match_model(spark):
    for seed in (1, 2):
        msgs, members = _data(seed)
        # other rows under the same id and time, some of them pointed to
        msgs += [dict(m, sender_id=f"u{i % 12}", content="y") for i, m in enumerate(msgs[::3])]
        got = {(r.conversation_id, r.user_id): r.unread for r in
               unread_counts(table(spark, "chat_members", members), table(spark, "messages", msgs)).collect()}
        assert got == _model_unread(msgs, members)


def test_timeline_positions_match_model(spark):
    msgs, _ = _data(3)
    got = {r.message_id: r.position for r in conversation_timeline(table(spark, "messages", msgs)).collect()}
    distinct = {tuple(sorted(m.items())): m for m in msgs}.values()
    want = {}
    by_conv = {}
    for m in distinct:
        if not m["is_deleted"]:
            by_conv.setdefault(m["conversation_id"], []).append(m)
    for rows in by_conv.values():
        for i, m in enumerate(sorted(rows, key=lambda m: (m["created_at"], m["id"])), start=1):
            want[m["id"]] = i
    assert got == want

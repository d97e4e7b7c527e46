"""The post archive keeps every value and stores each post once, over batches and restarts."""

from __future__ import annotations

import json
import os

from tidewater.plans.archive import run_post_archive
from tidewater.streaming.sources import json_post_stream

PLACE = {"country": "Norway", "country_code": "NO", "full_name": "Å, NO", "place_type": "city"}


def _post(post_id: int, day: int, text: str | None, place: dict | None = None) -> dict:
    return {"post_id": post_id, "created_at": f"2026-03-{day:02d}T23:59:59.123456Z", "user_handle": "u", "lang": None, "text": text, "place": place}


# Posts made up for this test.
POSTS = [
    _post(1, 1, 'line\nbreak, "quotes" and \\   🙂 ', PLACE), _post(2, 1, ""), _post(3, 1, None, dict.fromkeys(PLACE)),
    _post(4, 2, "late"), _post(5, 2, "  ", PLACE | {"country": ""}),
]


def _deliver(folder: str, name: str, posts: list[dict]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}.json", "w") as file:
        file.writelines(json.dumps(p) + "\n" for p in posts)


def _stored(df) -> list[tuple]:
    return sorted((r.post_id, r.created_at.isoformat(), str(r.day), r.user_handle, r.lang, r.text, r.place and r.place.asDict()) for r in df.collect())


def test_posts_are_stored_once_across_restarts(spark, scratch):
    feed = f"{scratch}/feed"
    for name, posts in {"a": [POSTS[0], POSTS[0], POSTS[3]], "b": POSTS[:3], "c": [*POSTS, *POSTS]}.items():
        _deliver(feed, name, posts)
        stored = run_post_archive(spark, json_post_stream(spark, feed), f"{scratch}/work")
    want = [(p["post_id"], p["created_at"][:-1], p["created_at"][:10], "u", None, p["text"], p["place"]) for p in POSTS]
    assert _stored(stored) == want
    assert sorted(d for d in os.listdir(f"{scratch}/work/archive") if d.startswith("day=")) == ["day=2026-03-01", "day=2026-03-02"]


def test_lines_that_are_no_posts_and_an_empty_feed(spark, scratch):
    feed = f"{scratch}/feed"
    _deliver(feed, "a", [])
    assert run_post_archive(spark, json_post_stream(spark, feed), f"{scratch}/work").collect() == []
    with open(f"{feed}/b.json", "w") as file:
        file.write("not json\n{}\n" + json.dumps(POSTS[1]) + "\n")
    assert [r.post_id for r in run_post_archive(spark, json_post_stream(spark, feed), f"{scratch}/work").collect()] == [2]

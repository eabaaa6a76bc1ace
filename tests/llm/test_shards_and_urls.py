import collections
import random
import zlib

from pyspark.sql import functions as F

from sluice.llm.shards import assign_shards, pack, pack_into
from sluice.llm.urls import host_of, judge_urls, path_of


def by_size(sizes):
    return sorted(collections.Counter(sizes).items(), reverse=True)


def filled_bins(sizes, packed):
    """Sizes of the items in each bin."""
    bins = collections.defaultdict(list)
    for (size, n), runs in zip(sizes, packed):
        assert sum(k for _, k in runs) == n
        for number, k in runs:
            bins[number] += [size] * k
    return [bins[i] for i in range(max(bins) + 1)]


def test_packing_takes_the_tightest_bin():
    """The same bins as placing one item after the other."""
    rng = random.Random(2)
    for case in ([7, 5, 3, 3, 2], [rng.randrange(1, 60) for _ in range(500)], [rng.randrange(1, 9) for _ in range(3000)], [120, 30, 30]):
        bins = []
        for size in sorted(case, reverse=True):
            fits = [b for b in bins if sum(b) + size <= 100]
            if not fits:
                bins.append([])
            (max(fits, key=sum) if fits else bins[-1]).append(size)
        sizes = by_size(case)
        assert sorted(map(sum, filled_bins(sizes, pack(sizes, 100)))) == sorted(map(sum, bins))
        assert pack(sizes, 100, len(bins) - 1) is None and pack(sizes, 100, len(bins)) is not None


def test_shards_are_even_and_keep_equal_texts_together(table):
    rng = random.Random(6)
    texts = ["x" * rng.randrange(400) + str(k % 900) for k in range(1500)] + ["same text"] * 40 + [None, "", "é"]
    rows = assign_shards(table(texts), 8).collect()
    assert len(rows) == len(texts)
    size, slots, homes = [0] * 8, [[] for _ in range(8)], {}
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.size == len(text.encode()) + 1 and r.text_crc32 == zlib.crc32(text.encode())
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
        assert homes.setdefault(text, r.shard) == r.shard
    assert max(size) - min(size) < 0.05 * max(size)
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    assert assign_shards(table([])).count() == 0


def test_large_groups_leave_no_shard_empty():
    rng = random.Random(3)
    small = [rng.randrange(1, 200) for _ in range(4000)]
    for large in ([sum(small) // 2], [sum(small) // 9], [sum(small), sum(small) // 12, sum(small) // 20]):
        sizes = by_size(small + large)
        bins = filled_bins(sizes, pack_into(sizes, 16))
        own = [b for b in bins if any(size in large and size > sum(small) / 15 for size in b)]
        rest = [sum(b) for b in bins if b not in own]
        assert len(bins) == 16 and own and all(len(b) == 1 for b in own)
        assert max(rest) - min(rest) < 0.05 * max(rest)


def test_hosts_paths_and_rules(spark):
    urls = ["http://A.Example.NET/en/x?q=/z", "https://example.com/de/1#t", "http://b.org/fr/", "http://x.net", "no scheme", None,
            "a://b://c/d", "http://notexample.net/en/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.page_id: r for r in judge_urls(pages).collect()}
    assert [(rows[i].host, rows[i].path) for i in range(8)] == [
        ("a.example.net", "/en/x"), ("example.com", "/de/1"), ("b.org", "/fr/"), ("x.net", ""), ("", ""), ("", ""), ("b:", "//c/d"), ("notexample.net", "/en/1")]
    assert [rows[i].rule for i in range(8)] == ["example.net/en/", "example.com/de/", "org/fr/", None, None, None, None, "net/"]
    assert [rows[i].verdict for i in (0, 1, 2, 7)] == ["allow", "block", "allow", "block"]
    assert judge_urls(pages.limit(0)).count() == 0


def test_trees_learn_from_decided_urls(spark):
    """URLs like the blocked ones are blocked, and others allowed."""
    urls = [f"http://h{k}.example.com/de/{k * 7}" if k % 2 else f"http://h{k}.example.org/fr/{k}/about" for k in range(200)]
    new = [f"http://h{k}.example.com/{k * 7}9" if k % 2 else f"http://h{k}.example.org/it/{k}/about" for k in range(100)]
    pages = spark.createDataFrame(list(enumerate(urls + new)), "page_id long, url string")
    judged = judge_urls(pages).where("page_id >= 200")
    right = judged.where((F.col("verdict") == "block") == (F.col("page_id") % 2 == 1)).count()
    assert judged.where("rule is not null").count() == 0 and right >= 90

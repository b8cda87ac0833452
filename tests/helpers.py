from collections import Counter


def _hashable(v):
    return bytes(v) if isinstance(v, (bytes, bytearray)) else v


def rows_of(df, columns=None):
    columns = columns or df.columns
    return Counter(tuple(_hashable(r[c]) for c in columns) for r in df.select(*columns).collect())


def model_rows(rows, columns):
    return Counter(tuple(_hashable(r[c]) for c in columns) for r in rows)


def assert_same(actual: Counter, expected: Counter):
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"

"""Archives that end early or are damaged keep every whole record."""

import gzip
import os

import pytest

from crawlframe.sources import warc

from archives import http_response, record


def made_up_records(count):
    return [
        record(f"http://example.com/{i}", http_response(os.urandom(300)), record_id=f"<urn:uuid:{i:036d}>")
        for i in range(count)
    ]


def read(path):
    rows = list(warc.read_records(str(path)))
    whole = [r for r in rows if not r["read_error"]]
    assert [r["record_index"] for r in rows] == list(range(len(rows)))
    assert len(rows) - len(whole) <= 1
    return whole, len(rows) - len(whole)


@pytest.mark.parametrize("share", [0.1, 0.35, 0.5, 0.77, 0.99])
def test_cut_gzip_per_record(tmp_path, share):
    members = [gzip.compress(r) for r in made_up_records(40)]
    data = b"".join(members)
    end = int(len(data) * share)
    (tmp_path / "a.warc.gz").write_bytes(data[:end])
    sizes, complete = 0, 0
    for member in members:
        sizes += len(member)
        complete += sizes <= end
    whole, errors = read(tmp_path / "a.warc.gz")
    # A record may be whole although its checksum is cut.
    assert len(whole) in (complete, complete + 1)
    assert errors == 1 or len(whole) == complete + 1 or sum(map(len, members[:complete])) == end


@pytest.mark.parametrize("share", [0.2, 0.6, 0.95])
def test_cut_gzip_of_the_whole_file(tmp_path, share):
    records = made_up_records(40)
    data = gzip.compress(b"".join(records))
    (tmp_path / "a.warc.gz").write_bytes(data[: int(len(data) * share)])
    whole, errors = read(tmp_path / "a.warc.gz")
    assert abs(len(whole) - 40 * share) <= 2 and errors == 1


def test_damage_inside_and_junk_behind(tmp_path):
    members = [gzip.compress(r) for r in made_up_records(10)]
    broken = members[6][:40] + b"\xff" * 60 + members[6][100:]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members[:6]) + broken + b"".join(members[7:]))
    whole, errors = read(tmp_path / "a.warc.gz")
    assert (len(whole), errors) == (6, 1)
    (tmp_path / "b.warc.gz").write_bytes(b"".join(members) + b"junk")
    assert len(read(tmp_path / "b.warc.gz")[0]) == 10


def test_a_failing_read_raises(tmp_path, monkeypatch):
    (tmp_path / "a.warc").write_bytes(b"".join(made_up_records(3)))

    class Dropped:
        def __enter__(self):
            return self

        def __exit__(self, *_):
            return False

        def read(self, size):
            raise ConnectionResetError("connection dropped")

    monkeypatch.setattr(warc, "open_path", lambda path: Dropped())
    with pytest.raises(OSError):
        list(warc.read_records(str(tmp_path / "a.warc")))

"""JSON files streamed as they land, and the history of records whose fields grow."""

import json

from paysift.operators.history import open_history, widen_attributes


def write(folder, name, *lines):
    folder.mkdir(exist_ok=True)
    (folder / name).write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def test_history_tracks_fields_that_appear_later(spark):
    def change(seq, op="UPDATE", **fields):
        return ({"customer_id": "C-1", "op": op, "seq": str(seq), "changed_at": f"2024-03-0{seq}T00:00:00.000000Z", **fields}, "f")

    records = [
        change(1, "INSERT", city="Lyon"),
        change(2, city="Lyon"),  # nothing new
        change(3, city="Lyon", segment="A"),  # a field for the first time
        change(4, city="Lyon", segment="B", tier="1"),
        change(5, city="Lyon", tier="1"),  # a field is gone
        change(6, "DELETE", city="Lyon", tier="1"),
    ]
    history = open_history(spark.createDataFrame(records[::-1], "fields map<string,string>, source_file string"))
    found = [(r.start_seq, r.end_seq, r.attributes) for r in history.orderBy("start_seq").collect()]
    assert found == [
        (1, 3, {"city": "Lyon"}),
        (3, 4, {"city": "Lyon", "segment": "A"}),
        (4, 5, {"city": "Lyon", "segment": "B", "tier": "1"}),
        (5, 6, {"city": "Lyon", "tier": "1"}),
    ]
    wide = widen_attributes(history)
    assert wide.columns[7:9] == ["segment", "tier"] and wide.filter("tier = '1'").count() == 2
    assert json.dumps(sorted(r.segment or "" for r in wide.collect())) == '["", "", "A", "B"]'

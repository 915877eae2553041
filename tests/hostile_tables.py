"""Small input tables in which nearly every row is an edge case.

All values, including the malformed JSON, are synthetic.
"""

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from snaptrail.schema import PAYLOAD_COLUMNS, PROVENANCE_COLUMNS
from snaptrail.sources.listings import TAGS_FIELD

_TEXT, _TIME = pa.string(), pa.timestamp("us")
_PAYLOAD_TYPES = {
    name: _TIME if name.endswith("_at") else _TEXT for name in PAYLOAD_COLUMNS
}
SCHEMAS = {
    "dataset_history": {
        **_PAYLOAD_TYPES,
        **dict(zip(PROVENANCE_COLUMNS, [_TEXT, _TEXT, _TIME])),
    },
    "snapshot_rows": {
        "page_no": pa.int32(),
        **dict(sorted(_PAYLOAD_TYPES.items())),
        "snapshot_hash": _TEXT,
    },
    "snapshot_catalog": {
        "snapshot_hash": _TEXT,
        "created": _TEXT,
        "tag_list": pa.struct({"nodes": pa.list_(pa.struct({"tag": _TEXT}))}),
    },
    "catalog_responses": {
        "response_id": pa.int64(),
        "fetched_at": _TIME,
        "body": _TEXT,
    },
    "export_tasks": {
        "task_id": _TEXT,
        "snapshot_hash": _TEXT,
        "started": _TIME,
        "status": _TEXT,
    },
    "result_lines": {"line_id": pa.int64(), "line_text": _TEXT},
}

EDGE_CASE_IDS = [None, "", "a", "A", "a ", "b", "c", "d", "e", "é", chr(0xFFFF), "😀"]
EDGE_CASE_VALUES = {
    "domain": [
        None,
        "",
        "x.example",
        "X.EXAMPLE",
        "y.example",
        "z.example",
        "w.example",
    ],
    "name": [
        None,
        "",
        " ",
        "Parks",
        " parks ",
        "PÄRKS",
        "pärks",
        'a,"b"',
        "Roads",
        "😀",
    ],
    "description": [
        None,
        "",
        "NULL",
        "a\r\nb\rc\n",
        '\\"',
        " \t",
        "#x",
        "\N{BOM}x",
        "a\0b",
        '""',
    ],
    "updated_at": [
        None,
        datetime(1970, 1, 1),
        datetime(2021, 11, 7, 1, 30),
        datetime(2021, 12, 20, 0, 0, 0, 1),
        datetime(2022, 2, 1, 0, 0, 0, 500000),
        datetime(2022, 3, 13, 2, 15),
        datetime(2030, 1, 1),
    ],
    "created_at": [
        None,
        datetime(2020, 2, 29),
        datetime(2022, 1, 31, 23),
        datetime(2031, 1, 1),
    ],
    "resource": [
        None,
        "[]",
        '{"type":"map","columns":[{"name":"p"',
        '{"type":"map","parent_id":"a"} trailing',
        "{'type':'map'}",
        '{"type":7,"parent_id":["a"],"columns":"p"}',
        '{"type":"map","parent_id":"a","columns":[]}',
        '{"type":"chart","parent_id":"b","columns":[{"name":"p","type":"text"},{"name":"q"}]}',
        '{"Type":"x","parent_id":"c","columns":[{"name":"q","type":"date"},{"name":"p"},null]}',
        ' {"parent_id":"lost","columns":[{"name":"p","type":"a"},{"name":"p","type":"b"},{}]} ',
        '{"type":"d\\u00e4ta\\n","parent_id":null,"columns":[{"name":"P","type":null},3]}',
    ],
    "classification": [
        None,
        "",
        "null",
        '{"category":"Health","keywords":[" Parks","parks","PÄRKS","",null,4," "]}',
        '{"category":"Roads","keywords":"a,b"}',
        '{"category":true,"keywords":["roads",["nested"]]}',
        '{"category":"","keywords":[]}',
        '{"category":"Health"}{"category":"Roads"}',
    ],
    "metadata": [
        None,
        '{"license":"Free"}',
        '{"license":null}',
        '{"license":{"id":1}}',
        '"x"',
    ],
    "permalink": [None, "", "https://x.example/d/1"],
    "link": [None, "", "https://x.example/d/1"],
    "owner": [None, '{"id":"o1","display_name":"Desk"}', '{"id":1}', '{"id":"o1",}'],
}
# Timestamps around the cutoff, a DST gap, month boundaries and a month without snapshots.
EDGE_CASE_TIMES = [
    datetime(2021, 12, 30, 0, 5),
    datetime(2022, 1, 1),
    datetime(2022, 1, 1, 0, 0, 0, 1),
    datetime(2022, 1, 2, 23, 59, 59, 999999),
    *(datetime(2022, 1, day, 0, 7, 0, 250000) for day in (3, 4, 9, 10, 11, 29, 30, 31)),
    datetime(2022, 1, 31, 12),
    datetime(2022, 3, 1),
    datetime(2022, 3, 13, 2, 30),
    datetime(2022, 3, 13, 2, 30),
    *(
        datetime(2022, 3, day, 0, 7)
        for day in (14, 15, 16, 20, 21, 22, 27, 28, 29, 30, 31)
    ),
    datetime(2022, 3, 31, 9),
    *(datetime(2022, 4, day) for day in (1, 2, 3, 4)),
]


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write all input tables as Parquet. Tables missing from `rows_by_table` are written empty."""
    for name, columns in SCHEMAS.items():
        table = pa.Table.from_pylist(rows_by_table.get(name, []), pa.schema(columns))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case rows for `write_tables`, keyed by table name."""
    rng = Random(seed)
    tables = {name: [] for name in SCHEMAS}
    datasets = {key: _random_payload(rng, key) for key in EDGE_CASE_IDS}
    active_ids = set(rng.sample(EDGE_CASE_IDS, 6))
    for index, timestamp in enumerate(EDGE_CASE_TIMES):
        active_ids ^= {key for key in EDGE_CASE_IDS if rng.random() < 0.25}
        for key in rng.sample(EDGE_CASE_IDS, 6):
            column = rng.choice([*EDGE_CASE_VALUES, "resource", "updated_at"])
            datasets[key] = {
                **datasets[key],
                column: rng.choice(EDGE_CASE_VALUES[column]),
            }
        rows = [datasets[key] for key in EDGE_CASE_IDS if key in active_ids]
        rows += [
            rng.choice([row, _random_payload(rng, row["id"])]) for row in rows[::4]
        ]
        if rng.random() < 0.08:
            rows = [_random_payload(rng, None)]
        _publish(rng, tables, index, timestamp, rows)
    _add_catalog_responses(rng, tables)
    return tables


def _random_payload(rng: Random, dataset_id: str | None) -> dict:
    return {
        "id": dataset_id,
        **{column: rng.choice(values) for column, values in EDGE_CASE_VALUES.items()},
    }


def _publish(
    rng: Random, tables: dict, index: int, timestamp: datetime, rows: list[dict]
) -> None:
    """Simulate cataloging, exporting and loading one snapshot, with random failures injected."""
    snapshot_hash = rng.choice([f"{index:05}", f"h/{index}=%é"])
    tag = rng.choice([f"{timestamp:%Y%m%d}-{index:06}", f"é/😀-{index:011}"])
    tags = [tag, *rng.sample([None, "latest", "latest", "x" * 16, f"{index:015}"], 2)]
    tags = rng.choices([tags, [*tags, "😀" * 15], [], None], [12, 2, 1, 1])[0]
    if rng.random() < 0.93:
        tag_list = None if tags is None else {"nodes": [{"tag": text} for text in tags]}
        created = timestamp.isoformat() if tags else "infinity"
        tables["snapshot_catalog"].append(
            {"snapshot_hash": snapshot_hash, "created": created, "tag_list": tag_list}
        )
    if rng.random() < 0.8:
        tables["snapshot_rows"] += [
            {**row, "snapshot_hash": snapshot_hash} for row in rows
        ]
    for attempt in range(rng.randrange(5)):
        tables["export_tasks"].append(
            {
                "task_id": f"{index}-{attempt}",
                "snapshot_hash": snapshot_hash,
                "started": rng.choice(
                    [None, timestamp, timestamp + timedelta(hours=1)]
                ),
                "status": rng.choice(
                    ["SUCCESS", "SUCCESS", "success", "FAILURE", None]
                ),
            }
        )

    history_rows = [
        {**row, **dict(zip(PROVENANCE_COLUMNS, [snapshot_hash, tag, timestamp]))}
        for row in rows
    ]
    if timestamp.month != 4 and rng.random() < 0.85:
        retagged_rows = [
            {**row, "snapshot_tag": f"old-{index}"} for row in history_rows
        ]
        load_variants = [
            history_rows,
            history_rows * 2,
            history_rows[1:],
            history_rows + retagged_rows,
            retagged_rows,
        ]
        tables["dataset_history"] += rng.choices(load_variants, [10, 1, 1, 1, 1])[0]
    if index % 7 == 0:
        for row in history_rows:
            line = {
                "line_id": len(tables["result_lines"]),
                "line_text": _random_json_line(rng, row),
            }
            tables["result_lines"].append(line)


def _random_json_line(rng: Random, row: dict) -> str:
    def to_json(**overrides) -> str:
        fields = {**row, **overrides}.items()
        record = {
            key: value
            for key, value in fields
            if value is not None or rng.random() < 0.5
        }
        return json.dumps(
            record, default=datetime.isoformat, ensure_ascii=rng.random() < 0.5
        )

    if rng.random() < 0.5:
        return to_json(ID=[1])
    return rng.choice(
        [
            " ",
            f"[{to_json()}]",
            to_json()[:-1],
            to_json() + "]",
            to_json(name=5),
            to_json(owner={"id": "o1"}),
            to_json(snapshot_tag=None),
            to_json(updated_at=""),
            to_json(created_at="2022-02-30T00:00:00"),
            to_json(created_at="2022-02-03 00:00:00"),
            to_json(snapshot_ts="2022-02-03T00:00:00Z"),
            to_json(snapshot_ts="2022-02-03T00:00:00.1234567"),
        ]
    )


def _add_catalog_responses(rng: Random, tables: dict) -> None:
    nodes = [
        {
            "imageHash": entry["snapshot_hash"],
            "created": entry["created"],
            TAGS_FIELD: entry["tag_list"],
        }
        for entry in tables["snapshot_catalog"]
    ]

    def build_body(*extra_nodes, **extra_keys) -> str:
        sampled_nodes = [*rng.choices(nodes, k=len(nodes)), *extra_nodes]
        return json.dumps(
            {"data": {"images": {"nodes": sampled_nodes}}, **extra_keys}, indent=1
        )

    long_tag = {"nodes": [{"tag": "t" * 15}]}
    bodies = [
        build_body({"created": "soon", TAGS_FIELD: long_tag}),
        build_body(),
        build_body(),
        build_body(
            {}, None, {"created": "2022-02-10T00:00:00.5", TAGS_FIELD: long_tag}
        ),
        build_body(errors=None),
        build_body()[:-1],
        build_body() + "<html>",
        '{"data":{"images":{"nodes":{}}}}',
        None,
    ]
    for response_id, body in enumerate(bodies):
        fetched_at = datetime(2022, 4, 5) + timedelta(days=response_id // 2)
        tables["catalog_responses"].append(
            {"response_id": response_id, "fetched_at": fetched_at, "body": body}
        )

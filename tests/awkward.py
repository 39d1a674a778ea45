"""Generate a small edge-case fleet dataset. All names, serials and malformed documents are synthetic.

The data has nulls in any column, dangling foreign keys, duplicate rows and skew (a third of the
foreign keys point to one hot key). Timestamps lie on a coarse grid, so that ties and gaps exactly
equal to a threshold are common.
"""

import json
from datetime import datetime, timedelta
from random import Random

from fleetpulse.functions.times import to_millis
from fleetpulse.settings import DEFAULTS, HOUR, MICROSECOND, MILLISECOND, MINUTE

NAMES = [
    "Bomba 1",
    "",
    "  padded ",
    'a "quoted", name',
    "back\\slash\\",
    "two\nlines\r\n",
    "#1 🙂",
    "001E12",
]
NOTES = [
    "",
    "Carteira 1, cliente premium",
    "CARTEIRA 2",
    "sul-norte, carteira 3",
    "carteira 12",
    "\x1c torre d'óleo 4b, nºum ßa 中a\x1f",
    "cartcarteira 1eira 2 nova",
    "\u00a0 Carteira\u00a01,  ÁREA\túmida\u2003\n",
]
PROFILES = [
    "MESA_MASTER",
    "EXECUTIVO_MASTER",
    "MESA_ANALISTA",
    "CLIENTE_COMUM",
    "cliente_comum",
    "OUTRO",
]
LABELS = [
    "Consumo de corrente",
    "Status da pressão",
    "NÍVEL",
    "Ni\u0301vel",
    "vazao",
    "Tensão A",
    "",
    7,
]
DIAGNOSTICS = [
    DEFAULTS.fault_diagnostic,
    DEFAULTS.fault_diagnostic.lower(),
    "Ruído",
    "Zumbido",
    "Água",
    "",
]
UNPARSEABLE_VALUES = [
    "",
    "3,6",
    "3d",
    "NaN",
    "Infinity",
    "1e999",
    "0x1p3",
    "\t4",
    "٣",
    True,
    [],
    {"id": 1},
]
SERIALS = [f"{n:06X}{n % 25:06X}" for n in range(10, 50)] + [
    "",
    "ab",
    " 00000a00000a",
    "00000B00000b ",
]
GATEWAYS = [f"GW-{n}" for n in range(30)] + ["", "00000A00000A"]
REPORTING_GATEWAYS = GATEWAYS + [f"unlisted-{n}" for n in range(16)]


class RandomDataGenerator(Random):
    def maybe(self, value: object, null_probability: float = 0.05) -> object:
        return None if self.random() < null_probability else value

    def pick(self, values: list) -> object:
        return self.maybe(self.choice(values))

    def hot(self, values: list) -> object:
        return values[0] if self.random() < 1 / 3 else self.pick(values)

    def link(self, num_rows: int) -> object:
        """Return a skewed, nullable foreign key from 0 to ``num_rows``, where ``num_rows`` is dangling."""
        return self.hot(list(range(num_rows + 1)))

    def time(self, step: timedelta, max_steps: int) -> datetime | None:
        """Return a nullable time from ``max_steps`` steps before the snapshot to one after, sometimes jittered."""
        jitter = self.choice([MICROSECOND, MILLISECOND, MINUTE]) * self.choice(
            [0, 0, 0, 0, 1, -1]
        )
        return self.maybe(DEFAULTS.as_of - self.randint(-1, max_steps) * step + jitter)

    def deletion(self) -> datetime | None:
        return self.maybe(self.time(24 * HOUR, 14), 0.9)

    def reading(self, values: list) -> object:
        return (
            self.choice(UNPARSEABLE_VALUES)
            if self.random() < 0.08
            else self.pick(values)
        )

    def heartbeat(self, step: timedelta, max_steps: int) -> int | None:
        timestamp = self.time(step, max_steps)
        if timestamp and self.random() < 0.95:
            return to_millis(timestamp)
        return self.pick([0, -1, 1706600000, 1706600000000000, 2**63 - 1, -(2**63)])

    def facility_text(self) -> str | None:
        template = self.choice(
            ["{}"] * 8 + [" {} ", "0{}", "{}.0", "+{}", "-{}", "{}.5", "un-{}", "{}\n"]
        )
        return self.maybe(template.format(self.link(9)))

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * 20
        self.shuffle(rows)
        return rows


def generate_edge_case_fleet(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the rows of every source table, keyed by table name."""
    rng = RandomDataGenerator(seed)
    return {
        "lookups": _make_lookups(),
        "companies": [_make_company(rng, n) for n in range(16)],
        "facilities": [
            {"facility_id": n, "name": rng.pick(NAMES), "tenant_id": n and rng.link(16)}
            for n in range(8)
        ],
        "app_users": [_make_user(rng, n) for n in range(12)],
        "assets": [_make_asset(rng, n) for n in range(40)],
        "boards": [_make_board(rng, n) for n in range(90)],
        "positions": [_make_position(rng, n) for n in range(400)],
        "endpoint_summaries": rng.with_repeats(
            [_make_report(rng, n) for n in range(900)] + _make_fading_signal_reports()
        ),
        "gateways": rng.with_repeats(
            [_make_registry_item(rng) for _ in range(120)] + [{}]
        ),
        "gateway_heartbeats": rng.with_repeats(
            [_make_heartbeat(rng) for _ in range(700)]
        ),
        "occurrences": [_make_ticket(rng, n) for n in range(400)],
        "occurrence_diagnostics": rng.with_repeats(
            [_make_diagnosis(rng) for _ in range(1200)]
        ),
    }


def _make_lookups() -> list[dict]:
    names_by_kind = {
        "sys_sensor_type": [
            "Mod Bus",
            "Vibração e temperatura",
            "Mod Bus",
            "mod bus",
            None,
        ],
        "sys_board_type": [None] * 6,
        "sys_asset_type": ["Motor", "Bomba"],
        "asset_type": [
            DEFAULTS.fault_asset_type,
            DEFAULTS.fault_asset_type,
            "Luminaria Publica",
            None,
        ],
        "facility_sector": NAMES,
        "representative": ["Norte", "Norte", None],
    }
    return [
        {"lookup_id": n, "kind": kind, "name": name}
        for kind in names_by_kind
        for n, name in enumerate(names_by_kind[kind])
    ]


def _make_company(rng: RandomDataGenerator, company_id: int) -> dict:
    return {
        "company_id": company_id,
        "name": rng.pick(NAMES),
        "complement": rng.maybe(NOTES[company_id % len(NOTES)]),
        "representative_id": rng.link(3),
        "skip_metrics": rng.pick([False] * 7 + [True]) if company_id else False,
    }


def _make_user(rng: RandomDataGenerator, user_id: int) -> dict:
    return {
        "user_id": user_id,
        "name": rng.pick(NAMES),
        "profile": rng.pick(PROFILES),
        "representative_id": rng.link(3),
    }


def _make_asset(rng: RandomDataGenerator, asset_id: int) -> dict:
    return {
        "asset_id": asset_id,
        "name": rng.pick(NAMES),
        "facility_id": asset_id and rng.link(8),
        "sys_asset_type_id": rng.link(2),
        "asset_type_id": asset_id and rng.link(4),
        "facility_sector_id": rng.link(len(NAMES)),
        "deleted_at": rng.deletion() if asset_id else None,
    }


def _make_board(rng: RandomDataGenerator, board_id: int) -> dict:
    return {
        "board_id": board_id,
        "asset_id": rng.link(40),
        "activator_id": rng.pick(SERIALS + SERIALS[:1] * 3),
        "updated_at": rng.time(48 * HOUR, 40),
        "updated_by": rng.link(12),
        "sys_board_type_id": rng.link(6),
    }


def _make_position(rng: RandomDataGenerator, position_id: int) -> dict:
    measures = [
        rng.pick([{"unit": "m", "label": rng.pick(LABELS)}] * 5 + [{}, 3])
        for _ in range(3)
    ]
    details = json.dumps(
        {"measures": measures[: rng.randint(0, 3)]}, ensure_ascii=position_id % 2 == 0
    )
    malformed_details = [details[:-2], "[]", "null", '{"measures": {"label": "Nível"}}']
    return {
        "position_id": position_id,
        "name": rng.pick(NAMES),
        "board_id": rng.pick(list(range(91))),
        "sys_sensor_type_id": rng.pick([0, 1, 1, 1, 2, 3, 4, 5]),
        "count_acquisitions": rng.maybe(position_id * 7),
        "last_acquisition_date": rng.choice(
            [rng.time(HOUR, 5), rng.time(HOUR, 60), rng.time(6 * HOUR, 130)] * 9
            + [datetime(1969, 12, 31, 23, 59, 30), datetime(2023, 3, 12, 2, 30)]
        ),
        "battery_voltage": rng.pick(
            [0.0, float("nan"), 1.015, 2.345, 2.999, 3.0, 3.125, 3.6, 3.6]
        ),
        "details": rng.pick([details] * 9 + malformed_details),
        "visible": rng.pick([True] * 15 + [False]),
        "deleted_at": rng.deletion(),
    }


def _make_report(rng: RandomDataGenerator, summary_id: int) -> dict:
    sensor = rng.hot([*SERIALS, "00000c00000c", "stranger"])
    gateway_index = len(SERIALS) if sensor not in SERIALS else SERIALS.index(sensor)
    fields = {
        "id": sensor,
        "type": rng.pick(["DAILY"] * 12 + ["WEEKLY", "daily"]),
        "gatewayId": rng.pick(
            REPORTING_GATEWAYS[gateway_index : gateway_index + 1 + gateway_index % 3]
        ),
        "firmware": rng.pick(
            ["FwC-1.7"] * 4 + ["FwC-1.6", "fwc-1.7", "2.0.3", 17, "", "1.é"]
        ),
        "hardwareVersion": rng.pick(["1.1", "1.3", 1.3]),
        "batch": rng.pick(["L1", "L2", "l1", ""]),
        "acquisitionInterval": rng.reading([10, "30", 0, -5, 7.5]),
        "spectralWindow": rng.reading([2049, -7, " +12 ", 1024.5, 10**19]),
        "batteryLifeForecast": rng.reading(
            [0, -1, 10**17, 1706662799999, 1706756399999, "1706756400000"]
        ),
        "temperature": rng.reading(
            [24.5, 25.5, -0.2, 60, 60.1, 61, 70, " 75 ", "7.1e1", 80]
        ),
        "batteryConsumption": rng.reading([0.1, 0.1004, 0.1006, "1.5e-1", ".02", 0.2]),
        "initialBatteryVoltage": rng.reading([3.6, 3.585, "3.", 3.125]),
        "lastCollectRSSI": rng.reading(
            [-60, -75.5, -90, -91, "-100", 0, 5, 9.9, 7.25, 10]
        ),
        "isRetrofit": rng.pick([True, False]),
        "isGatewayOnFacility": rng.pick([True, False, "true", 1, "TRUE"]),
        "isGatewayConnected": rng.pick([True, False, "false", 0]),
        "debug": rng.maybe({"id": "probe", "note": 'say "id": 12', "ID": [1, 2]}, 0.9),
    }
    payload = json.dumps(
        {
            key: value
            for key, value in fields.items()
            if value is not None or rng.random() < 0.5
        },
        separators=rng.choice([(", ", ": "), (",", ":")]),
    )
    malformed_payloads = [
        payload[: rng.randrange(len(payload))],
        f"[{payload}]",
        payload * 2,
        payload.replace('"', "'"),
        "{}",
        None,
    ]
    return {
        "summary_id": summary_id,
        "reported_at": rng.choice(
            [rng.time(12 * HOUR, 30), rng.time(HOUR, 300), rng.time(HOUR / 2, 50)]
        ),
        "report": rng.choice(malformed_payloads) if rng.random() < 0.06 else payload,
    }


def _make_fading_signal_reports() -> list[dict]:
    """Build reports for two sensors whose RSSI drops 1 dB per day, one with too few days to detect a trend."""
    return [
        {
            "summary_id": 1000 * num_days + day,
            "reported_at": DEFAULTS.as_of - 24 * day * HOUR,
            "report": json.dumps(
                {
                    "id": f"fading-{num_days}",
                    "type": "DAILY",
                    "lastCollectRSSI": day - 80,
                }
            ),
        }
        for num_days in (6, 7)
        for day in range(num_days)
    ]


def _make_registry_item(rng: RandomDataGenerator) -> dict:
    net = {"mode": rng.pick(NAMES), "signal": rng.pick([-60, 0])}
    config = {
        "firmware": rng.pick(["G1"]),
        "net": rng.maybe(net),
        "channels": rng.pick([[], [20, None, 11]]),
    }
    whitespace_suffixes = ["", "", "", "\u200b", "\r\n", "\xa0", " "]
    return {
        "gateway_id": rng.maybe(rng.choice(GATEWAYS) + rng.choice(whitespace_suffixes)),
        "facility_id": rng.facility_text(),
        "health_check_date": rng.choice(
            [
                rng.heartbeat(30 * MINUTE, 2),
                rng.heartbeat(HOUR, 60),
                rng.heartbeat(6 * HOUR, 130),
            ]
        ),
        "config": rng.maybe(config),
    }


def _make_heartbeat(rng: RandomDataGenerator) -> dict:
    return {
        "gateway_id": rng.hot([*GATEWAYS[:12], "unlisted-0"]),
        "facility_id": rng.facility_text(),
        "health_check_date": rng.heartbeat(30 * MINUTE, 110),
        "received_at": DEFAULTS.as_of - rng.randrange(3) * HOUR,
    }


def _make_ticket(rng: RandomDataGenerator, occurrence_id: int) -> dict:
    created_at = rng.choice([rng.time(HOUR, 300), rng.time(120 * HOUR, 30)])
    duration = rng.choice(
        [-HOUR, 0 * HOUR, MICROSECOND, HOUR, 7 * HOUR, 120 * HOUR, 240 * HOUR]
    )
    return {
        "occurrence_id": occurrence_id,
        "asset_id": rng.link(40),
        "created_at": created_at,
        "closed_at": rng.maybe((created_at or DEFAULTS.as_of) + duration, 0.25),
        "deleted_at": rng.deletion(),
    }


def _make_diagnosis(rng: RandomDataGenerator) -> dict:
    is_free_text = rng.random() < 1 / 3
    return {
        "occurrence_id": (
            rng.randrange(5) if is_free_text else rng.pick(list(range(401)))
        ),
        "diagnostic": (
            f"nota {rng.randrange(150)}" if is_free_text else rng.hot(DIAGNOSTICS)
        ),
        "deleted_at": rng.deletion(),
    }

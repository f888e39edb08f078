"""Generate random source tables with as many edge cases as the schemas allow.

All names and texts are synthetic, and many are deliberately malformed. Values come from small
pools, so ties, duplicates and boundary values are common. Foreign keys are skewed: about a third
of the references to each table use its first id. Any nullable value may be null.
"""

import random
from datetime import datetime, timedelta
from typing import Any

from heatgrade.sources.schemas import SCHEMAS

DAYS = (
    "2025-11-30 2025-12-31 2026-01-01 2026-01-20 2026-02-01 2026-02-28 2026-03-01 2026-03-16 "
    "2026-03-17 2026-03-17 2026-03-18 2026-03-31 2026-04-01 2026-04-30 2026-05-01 2026-06-01"
).split()
OFFSET_SECONDS = (0, 0, -0.000001, 0.000001, 3600, 7200, 9000, 30000, 30000.25, 86399)
TEXTS = (
    "A",
    "a",
    "А",
    "a ",
    "a\N{NO-BREAK SPACE}",
    "B",
    "",
    " ",
    'q"u,o\\te',
    "two\r\nlines",
    "😀",
)
FOLDERS = (
    "Секция 1",
    "Секция 1",
    "Секция 10",
    "Секция_1",
    "Шкаф",
    "Шкаф 2",
    "A >",
    "%",
    "",
)
STICKERS = (
    ">100",
    "70-90",
    "90,5",
    "-5",
    "0",
    "",
    " ",
    "нет",
    "９０",
    "085",
    "a\n120",
    "9" * 20,
)
TEMPERATURES = (
    0,
    20,
    20,
    30,
    30.1,
    34.4,
    45.6,
    49.2,
    60,
    90,
    90.125,
    20.25,
    -61,
    400,
    999999.999,
)
CURRENTS = (0, 29, 30, 40, 50, 60, 66.667, 80, 100, 120, 150, 151, -80, 0.001)
FACILITIES = ("Главный корпус", "Главный корпус", "главный корпус", "Склад", "")
INSPECTOR_NAMES = ("Первый П. П.", "ПЕРВЫЙ П. П.", "Второй В. В.", "Ёлкин Ё. Ё.", "")

ROW_COUNTS = {
    "p": 7,
    "f": 14,
    "t": 5,
    "e": 60,
    "c": 120,
    "i": 260,
    "d": 130,
    "m": 300,
    "w": 70,
}
NUM_INSPECTORS = 40
MAX_INT = 2**31 - 1


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all twelve source tables, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    return {name: getattr(generator, name)() for name in SCHEMAS}


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def plant(self) -> list[dict]:
        names = ("Север", "Север", "СЕВЕР", "Юг / «1»", "", None, "Запад")
        return [
            {
                "id": f"p{n}",
                "name": name,
                "is_deleted": self._deleted(),
                "facilities": [
                    {
                        "id": f"f{k}",
                        "name": self._any(*FACILITIES),
                        "is_deleted": self._deleted(),
                    }
                    for k in (2 * n, 2 * n + 1)
                ],
            }
            for n, name in enumerate(names)
        ]

    def plant_reference(self) -> list[dict]:
        signatory = {"position": "Chief\nengineer", "full_name": None}
        return [
            {
                "plant_name": name,
                "montage": self._any(
                    {"montage_name": "fit", "montage_result": None}, None
                ),
                "inspection": self._any(
                    {"inspection_name": "look", "inspection_result": "seen"}
                ),
                "signatories": self._any(
                    [], [signatory], [signatory, None, signatory], None
                ),
            }
            for name in ("Default", "Default", "Север", "Север", "", None, "Nowhere")
        ]

    def defect_type(self) -> list[dict]:
        limits = ((90, 40), (85, 32.5), (0, 0), (None, 40), (90.005, None))
        return [
            {
                "id": f"t{n}",
                "name": self._any("X", "Y"),
                "t_max": t_max,
                "t_excess": t_excess,
            }
            for n, (t_max, t_excess) in enumerate(limits)
        ]

    def inspector(self) -> list[dict]:
        rows = [
            {
                "id": n,
                "full_name": self._any(*INSPECTOR_NAMES),
                "position": self._any(*TEXTS),
                "is_deleted": self._deleted(),
                "plant_ids": self._some("p", 7),
            }
            for n in range(NUM_INSPECTORS)
        ]
        rows[0]["plant_ids"] = ["p0", "p1", "p1", "p2", "p3", "p4", "p5", None, "gone"]
        return rows

    def equipment(self) -> list[dict]:
        return [self._one_equipment(n) for n in range(ROW_COUNTS["e"])]

    def inspection(self) -> list[dict]:
        return [
            {
                "id": f"i{n}",
                "equipment_id": self._key("e"),
                "inspector_id": self._inspector(),
                "started_at": self._any(self._time()),
                "status": self._any(*["COMPLETED"] * 4, "completed", "x' OR '1'='1"),
                "is_deleted": self._deleted() if n else False,
                "synced_at": self._time(),
            }
            for n in range(ROW_COUNTS["i"])
        ]

    def inspection_step(self) -> list[dict]:
        steps = [self._one_step() for _ in range(1500)]
        steps += self.random.choices(steps[:40], k=100)
        return [
            step | {"id": f"s{n}", "synced_at": self._time()}
            for n, step in enumerate(steps)
        ]

    def equipment_defect(self) -> list[dict]:
        return [
            {
                "id": f"d{n}",
                "equipment_id": self._key("e"),
                "unit_name": self._any("A", "A", *TEXTS),
                "status": self._any(
                    *["DETECTED"] * 4, "RESOLVED", "RESOLVED", "detected"
                ),
                "detected_at": self._any(self._time()),
                "resolved_at": self._any(self._time(), self._time(), None),
                "is_deleted": self._deleted() if n else False,
            }
            for n in range(ROW_COUNTS["d"])
        ]

    def inspection_image(self) -> list[dict]:
        return [
            {
                "id": f"m{n}",
                "image_type": self._any(
                    "VISUAL", "VISUAL", "THERMAL", "THERMAL", "thermal"
                ),
                "original_file_name": self._any("IMG", "IMG", "", "ccd", "a_CCD_b"),
                "is_deleted": self._deleted(),
            }
            for n in range(ROW_COUNTS["m"])
        ]

    def sticker_installation(self) -> list[dict]:
        rows = [
            {
                "control_point_id": self._key("c"),
                "inspector_id": self._inspector(),
                "installed_at": self._any(self._time()),
                "kind": self._any(
                    "INSTALLATION", "INSTALLATION", "REPLACEMENT", "installation"
                ),
                "count": self._any(0, 1, 5, -2, MAX_INT, None),
                "synced_at": self._time(),
            }
            for _ in range(400)
        ]
        return (
            rows + rows[:20] + [row | {"synced_at": self._time()} for row in rows[:20]]
        )

    def work_log(self) -> list[dict]:
        return [self._one_shift(n) for n in range(ROW_COUNTS["w"])]

    def work_log_inspector(self) -> list[dict]:
        return [
            {"work_log_id": self._key("w"), "inspector_id": self._inspector()}
            for _ in range(150)
        ]

    def _one_equipment(self, index: int) -> dict:
        path = self.random.choices(FOLDERS, k=self.random.randint(1, 3))
        points = [
            {
                "id": f"c{k}",
                "point_count": self._any(0, 3, MAX_INT),
                "is_deleted": self._deleted(),
            }
            for k in (2 * index, 2 * index + 1)
        ]
        return {
            "id": f"e{index}",
            "name": self._any(path[-1]),
            "plant_id": self._key("p"),
            "plant_name": self._any("Север", "Юг"),
            "facility_id": self._key("f"),
            "facility_name": self._any(*FACILITIES),
            "equipment_path": self._any(" > ".join(path)),
            "equipment_depth": self._any(len(path)),
            "equipment_type_name": self._any(
                "Электродвигатель", "Двигатель", "Щит", "щит", ""
            ),
            "is_container": self._any(len(path) == 1, len(path) < 3),
            "is_deleted": self._any(False, False, False, True),
            "total_point_count": self._any(0, 3, 6),
            "total_sticker_count": self._any(2, None),
            "control_points": self._any(points, points, points, []),
        }

    def _one_step(self) -> dict:
        flags = (
            "is_sticker_present",
            "is_test_ready",
            "is_attention_required",
            "is_resolved",
        )
        return {
            "inspection_id": self._key("i"),
            "defect_id": self._any(self._key("d"), self._key("d"), None),
            "defect_type_id": self._key("t"),
            "sticker_name": self._any("S", "s"),
            "unit_name": self._any("A", "A", *TEXTS),
            "started_at": self._any(self._time()),
            "t_sticker": self._any(*STICKERS),
            "t_environment": self._any(20, 20, 20, 0, 20.004, -5.5),
            "t_similar_unit": self._any(30, 0, None),
            "t_observed": self._any(*TEMPERATURES),
            "measured_current": self._any(*CURRENTS),
            "nominal_current": self._any(*[100] * 8, 0, -100, 90, 999999.999),
            "is_deleted": self._deleted(),
            "image_ids": (
                self._some("m", 3) if self.random.random() < 0.15 else self._any([])
            ),
            **{flag: self._any(True, True, False) for flag in flags},
        }

    def _one_shift(self, index: int) -> dict:
        start = self._time()
        hours = self.random.choice((-1, 0, 0.001, 1, 1, 2, 8, 24, 500, 24 * 365 * 40))
        return {
            "id": f"w{index}",
            "inspector_id": self._inspector(),
            "plant_id": self._key("p"),
            "started_at": self._any(start),
            "completed_at": self._any(start + timedelta(hours=hours)),
            "installation_percentage": self._any(0, 33.333, 100),
        }

    def _any(self, *options: Any) -> Any:
        return None if self.random.random() < 0.06 else self.random.choice(options)

    def _deleted(self) -> bool | None:
        return self._any(*[False] * 12, True)

    def _number_below(self, row_count: int) -> int:
        """Return a row index skewed toward 0, or occasionally `row_count` as an orphan key."""
        return 0 if self.random.random() < 1 / 3 else self.random.randint(1, row_count)

    def _key(self, prefix: str) -> str | None:
        return self._any(f"{prefix}{self._number_below(ROW_COUNTS[prefix])}")

    def _inspector(self) -> int | None:
        return self._any(self._number_below(NUM_INSPECTORS))

    def _some(self, prefix: str, max_keys: int) -> list | None:
        return self._any(
            [self._key(prefix) for _ in range(self.random.randint(0, max_keys))]
        )

    def _time(self) -> datetime:
        day = datetime.fromisoformat(self.random.choice(DAYS))
        return day + timedelta(seconds=self.random.choice(OFFSET_SECONDS))

"""Model backends for tests."""

from __future__ import annotations

import sys
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

from pyspark import cloudpickle

from shoptrail.enrichment.backends import RuleBasedBackend

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class RecordingBackend:
    """Wraps ``RuleBasedBackend``, recording prompts to disk because it runs in worker processes."""

    folder: Path
    tasks: int | None = 2
    dies_after: int | None = None

    def complete(self, prompts: Sequence[str]) -> list[str | None]:
        if self.dies_after is not None and len(self.prompts()) >= self.dies_after:
            raise ConnectionError("the model has gone")
        for prompt in prompts:
            (self.folder / f"{uuid.uuid4()}.prompt").write_bytes(prompt.encode())
        return RuleBasedBackend().complete(prompts)

    def prompts(self) -> list[str]:
        return [path.read_bytes().decode() for path in self.folder.glob("*.prompt")]


@dataclass
class FixedBackend:
    """Returns the same reply for every prompt."""

    reply: str | None
    tasks: int | None = None

    def complete(self, prompts: Sequence[str]) -> list[str | None]:
        return [self.reply] * len(prompts)

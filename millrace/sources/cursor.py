"""Progress checkpoints for jobs that have no output table to store their position in."""

from pyspark.sql import SparkSession

from millrace.sources.folders import Folder


class Cursor:
    """A job's last processed position. Each save creates a new file to avoid partial writes."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def load(self) -> str | None:
        """Return the latest saved position, or ``None`` before the first save."""
        checkpoints = self._saves()
        return self._folder.read_text(checkpoints[-1]) if checkpoints else None

    def save(self, position: str) -> None:
        """Checkpoint ``position``. Call this only after the output up to it is committed."""
        self._folder.write_text(
            f"{max(map(int, self._saves()), default=0) + 1:08d}", position
        )

    def _saves(self) -> list[str]:
        return [name for name in self._folder.names() if name.isdigit()]

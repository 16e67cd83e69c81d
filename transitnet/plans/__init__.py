"""End-to-end network builds and the stage store that makes them restartable."""

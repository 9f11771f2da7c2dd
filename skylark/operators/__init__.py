"""DataFrame -> DataFrame steps; the stateless ones serve tables and streams alike."""

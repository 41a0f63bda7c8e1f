"""Analyses as DataFrame plans over a clean :class:`~spokewise.schemas.Tables` bundle."""

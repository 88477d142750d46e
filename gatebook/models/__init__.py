"""Fitted models. Each saves its trained artifacts to an output directory and returns scored rows."""

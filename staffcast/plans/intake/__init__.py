"""Ingest and clean the raw request, provider productivity and provider registry tables."""

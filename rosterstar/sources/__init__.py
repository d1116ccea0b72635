"""Readers: table sources (files or JDBC), CSV datasets and landed extract lines."""

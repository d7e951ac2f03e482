"""Clickstream ML models for intent labelling, prediction, segmentation and recommendations."""

"""Tests for the training-data operators. All texts, pages and chats defined here are synthetic."""

"""The 19 quality checks of the booking load, in the order the gate applies them."""

from __future__ import annotations

from batchmart.operators.quality import (
    COMPLETENESS, NON_EMPTY, NON_NEGATIVE, NOT_NULL, UNIQUE, Check, FeedRules,
)

BOOKING_RULES = FeedRules(
    feed="bookings",
    prefix="Booking Data Check Failed: ",
    checks=(
        Check(1, "bookings", NON_EMPTY),
        Check(2, "bookings", UNIQUE, "booking_id"),
        Check(3, "bookings", NOT_NULL, "customer_id"),
        Check(4, "bookings", NOT_NULL, "booking_date"),
        Check(5, "bookings", NOT_NULL, "amount"),
        Check(6, "bookings", NOT_NULL, "booking_type"),
        Check(7, "bookings", NOT_NULL, "booking_status"),
        Check(8, "bookings", NON_NEGATIVE, "amount"),
        Check(9, "bookings", NON_NEGATIVE, "quantity"),
        Check(10, "bookings", NON_NEGATIVE, "discount"),
        Check(11, "bookings", COMPLETENESS, "hotel_name", segment="Hotel", min_ratio=0.5),
        Check(12, "bookings", COMPLETENESS, "flight_number", segment="Flight", min_ratio=0.8),
    ),
)

CUSTOMER_RULES = FeedRules(
    feed="customers",
    prefix="Customer Data Check Failed: ",
    checks=(
        Check(13, "customers", NON_EMPTY),
        Check(14, "customers", UNIQUE, "customer_id"),
        Check(15, "customers", NOT_NULL, "customer_name"),
        Check(16, "customers", NOT_NULL, "customer_address"),
        Check(17, "customers", NOT_NULL, "email"),
        Check(18, "customers", NOT_NULL, "valid_from"),
        Check(19, "customers", NOT_NULL, "valid_to"),
    ),
)

-- Risk events with the points that each costs.
-- uses: fact_behavior
SELECT *, coalesce(MAP {
    'HARD_BRAKE': 2, 'HARD_ACCEL': 1.5, 'RAPID_ACCEL': 1.5, 'SPEEDING': 3, 'FATIGUE': 5, 'UNBUCKLED': 1,
    'NO_SEATBELT': 1
}[risk_type], 0)::DOUBLE AS points
FROM fact_behavior

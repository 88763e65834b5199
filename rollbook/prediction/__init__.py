"""Models trained on earlier terms: drop risk, grades, demand, recommendations and segments."""

from rollbook.prediction.demand import forecast_course_demand
from rollbook.prediction.outcomes import predict_drop_risk, predict_final_grade
from rollbook.prediction.recommendations import recommend_courses
from rollbook.prediction.segments import student_segments

__all__ = [
    "forecast_course_demand",
    "predict_drop_risk",
    "predict_final_grade",
    "recommend_courses",
    "student_segments",
]

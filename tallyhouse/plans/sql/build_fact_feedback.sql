SELECT feedback_id AS FeedbackID, order_id AS OrderID, feedback_score AS FeedbackScore,
    sent_at AS FeedbackFormSentDate, answered_at AS FeedbackAnswerDate
FROM answered_forms

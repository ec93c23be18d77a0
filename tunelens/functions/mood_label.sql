CASE
    WHEN valence::DOUBLE > 0.7::DOUBLE THEN 'Happy'
    WHEN valence::DOUBLE > 0.5::DOUBLE THEN 'Positive'
    WHEN valence::DOUBLE > 0.3::DOUBLE THEN 'Neutral'
    WHEN valence::DOUBLE > 0.1::DOUBLE THEN 'Melancholic'
    ELSE 'Sad'
END

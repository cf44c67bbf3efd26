SELECT * FROM user_logins WHERE dt = :dt
